"""Keyword tagging over a document corpus: wrap the first occurrence of each listed word with
start and end markers, applying the words in list order.

Input: ``documents`` (doc_id, text, ...). Matching is case-sensitive and also finds words inside
longer words and inside markers added for earlier words. Every document is processed whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import tag_first
from quarry.tables import table

# Words to tag, in the order they are applied, and the markers placed around each match.
DEFAULT_WORDS = ["the", "and"]
OPEN_MARK = "*1"
CLOSE_MARK = "*12"


def tag_keywords(docs: DataFrame, col: str = "text", words: Sequence[str] = DEFAULT_WORDS,
                 open_mark: str = OPEN_MARK, close_mark: str = CLOSE_MARK, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id and the tagged text (null text stays null)."""
    return docs.select(F.col(id_col), tag_first(col, words, open_mark, close_mark).alias("tagged"))


def keyword_tagging(spark: SparkSession, root: str) -> DataFrame:
    return tag_keywords(table(spark, root, "documents"))


def _tag_sql(expr: str, word: str) -> str:
    n = len(word)
    return (f"CASE WHEN strpos({expr}, '{word}') > 0 THEN substr({expr}, 1, strpos({expr}, '{word}') - 1) || "
            f"'{OPEN_MARK}{word}{CLOSE_MARK}' || substr({expr}, strpos({expr}, '{word}') + {n}) ELSE {expr} END")


# Reference SQL (DuckDB): the two default words applied one after the other.
KEYWORD_TAGGING_SQL = f"""
SELECT doc_id, {_tag_sql('t1', 'and')} AS tagged FROM (
  SELECT doc_id, {_tag_sql('text', 'the')} AS t1 FROM documents)
"""
