"""Book-catalogue analyses: distinct books, books per byline or author and year, the most prolific
authors, and profiles of nulls and candidate keys.

``pub_year`` is the third ``/`` field of ``publication_date`` read as an integer, without
validating the date (``5/3/97`` gives 97). Author bylines split on every ``/`` without trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import explode_delimited, token_int
from quarry.operators import count_distinct_by, key_profile, null_profile, rows_at_max
from quarry.tables import table

# Columns that could identify a book.
CANDIDATE_KEYS = ["book_id", "isbn", "isbn13"]


def with_pub_year(books: DataFrame) -> DataFrame:
    return books.withColumn("pub_year", token_int("publication_date", "/", 2))


def total(books: DataFrame) -> DataFrame:
    return books.agg(F.count_distinct("book_id").cast("bigint").alias("books"))


def by_byline_year(books: DataFrame) -> DataFrame:
    """Distinct books per unsplit ``authors`` byline and year; a null byline is its own group."""
    return count_distinct_by(with_pub_year(books), ["authors", "pub_year"], "book_id", "books")


def by_author_year(books: DataFrame) -> DataFrame:
    """Distinct books per individual author (split on ``/``, untrimmed) and year."""
    authors = with_pub_year(books).select("book_id", "pub_year", explode_delimited("authors", "/").alias("author"))
    return count_distinct_by(authors, ["author", "pub_year"], "book_id", "books").select("author", "pub_year", "books")


def most_prolific(books: DataFrame) -> DataFrame:
    """Authors whose sum of yearly distinct-book counts is the highest; ties kept.

    The maximum is a one-row aggregate joined back (no global sort or single-partition window).
    """
    totals = by_author_year(books).groupBy("author").agg(F.sum("books").cast("bigint").alias("books"))
    return rows_at_max(totals, "books")


def books_null_profile(books: DataFrame) -> DataFrame:
    return null_profile(books)


def books_key_profile(books: DataFrame) -> DataFrame:
    return key_profile(books, CANDIDATE_KEYS)


def book_total(spark: SparkSession, root: str) -> DataFrame:
    return total(table(spark, root, "book_catalog"))


def books_by_byline_year(spark: SparkSession, root: str) -> DataFrame:
    return by_byline_year(table(spark, root, "book_catalog"))


def books_by_author_year(spark: SparkSession, root: str) -> DataFrame:
    return by_author_year(table(spark, root, "book_catalog"))


def most_prolific_authors(spark: SparkSession, root: str) -> DataFrame:
    return most_prolific(table(spark, root, "book_catalog"))


def book_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return books_null_profile(table(spark, root, "book_catalog"))


def book_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return books_key_profile(table(spark, root, "book_catalog"))


# Reference SQL (DuckDB) for each query above.
_YEAR = "TRY_CAST(split_part(publication_date, '/', 3) AS INTEGER)"
_AUTHOR_YEAR = f"""
SELECT author, pub_year, count(DISTINCT book_id) AS books FROM (
  SELECT book_id, {_YEAR} AS pub_year, unnest(string_split(authors, '/')) AS author
  FROM book_catalog WHERE authors IS NOT NULL) GROUP BY 1, 2"""

BOOK_TOTAL_SQL = "SELECT CAST(count(DISTINCT book_id) AS BIGINT) AS books FROM book_catalog"

BOOKS_BY_BYLINE_YEAR_SQL = f"""
SELECT authors, {_YEAR} AS pub_year, CAST(count(DISTINCT book_id) AS BIGINT) AS books
FROM book_catalog GROUP BY 1, 2
"""

BOOKS_BY_AUTHOR_YEAR_SQL = _AUTHOR_YEAR

MOST_PROLIFIC_AUTHORS_SQL = f"""
WITH t AS (SELECT author, CAST(sum(books) AS BIGINT) AS books FROM ({_AUTHOR_YEAR}) GROUP BY 1)
SELECT author, books FROM t WHERE books = (SELECT max(books) FROM t)
"""

BOOK_NULL_PROFILE_SQL = """
SELECT 'book_id' AS column_name, count(*) FILTER (WHERE book_id IS NULL) AS null_count FROM book_catalog
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM book_catalog
UNION ALL SELECT 'authors', count(*) FILTER (WHERE authors IS NULL) FROM book_catalog
UNION ALL SELECT 'average_rating', count(*) FILTER (WHERE average_rating IS NULL) FROM book_catalog
UNION ALL SELECT 'isbn', count(*) FILTER (WHERE isbn IS NULL) FROM book_catalog
UNION ALL SELECT 'isbn13', count(*) FILTER (WHERE isbn13 IS NULL) FROM book_catalog
UNION ALL SELECT 'language_code', count(*) FILTER (WHERE language_code IS NULL) FROM book_catalog
UNION ALL SELECT 'num_pages', count(*) FILTER (WHERE num_pages IS NULL) FROM book_catalog
UNION ALL SELECT 'publication_date', count(*) FILTER (WHERE publication_date IS NULL) FROM book_catalog
UNION ALL SELECT 'publisher', count(*) FILTER (WHERE publisher IS NULL) FROM book_catalog
"""

BOOK_KEY_PROFILE_SQL = """
SELECT 'book_id' AS column_name, count(*) AS total_rows, count(DISTINCT book_id) AS distinct_values,
       count(*) FILTER (WHERE book_id IS NULL) AS null_rows FROM book_catalog
UNION ALL SELECT 'isbn', count(*), count(DISTINCT isbn), count(*) FILTER (WHERE isbn IS NULL) FROM book_catalog
UNION ALL SELECT 'isbn13', count(*), count(DISTINCT isbn13), count(*) FILTER (WHERE isbn13 IS NULL) FROM book_catalog
"""
