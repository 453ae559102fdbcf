"""Documents to training sequences: drop toxic texts, exact and near copies, mix domains, and pack.

``run`` applies STAGES one after another. Each stage takes (spark, docs, folder of tables) and returns what
it keeps; that is written as Parquet in the shared checkpoint folder and read again by the next one.
All stages but the last keep the columns of ``docs``. An empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import exact_duplicates, text_digest
from quarry.llm.mixing import domain_labels, mixing_rates
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.toxicity import with_toxicity
from quarry.session import stored
from quarry.tables import table

MOST_TOXIC = 0.5
# After the toxic texts are gone, text of low quality is to make up a twentieth of the tokens.
TARGETS = {"prose": 0.95, "junk": 0.05}


def _without(docs: DataFrame, dropped: DataFrame, name: Column, of: str) -> DataFrame:
    """``docs`` without the rows in ``dropped``. As ids may repeat, a row is found by its id and ``name``,
    a hash of its text, which ``dropped`` has in column ``of``."""
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col(of).alias("dropped_name"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (name == dropped["dropped_name"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose probability of being toxic is at most MOST_TOXIC; null texts are not toxic."""
    return with_toxicity(docs, table(spark, tables, "labels")).where(F.col("p_toxic") <= MOST_TOXIC).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts; of rows that repeat an id and its text one stays."""
    found = stored(exact_duplicates(docs), "exact-copies")
    if found.where("not kept and doc_id <=> keep_id").take(1):
        docs = docs.groupBy(docs["doc_id"].alias("id"), text_digest(docs["text"]).alias("digest")).agg(
            F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _without(docs, found.where("not (doc_id <=> keep_id)"), text_digest(docs["text"]), "digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not (doc_id <=> component_id)"), F.xxhash64(docs["text"]), "text_hash")


def mix_domains(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as its mixing rate says: good prose once or more, junk as its target needs.
    Rows with the same id come equally often."""
    rates = mixing_rates(docs, domain_labels(table(spark, tables, "labels")), TARGETS, size=1.0, keep="prose")
    copies = rates.groupBy(F.col("doc_id").alias("rated_id")).agg(F.max("copies").alias("times")).where("times > 0")
    copies = copies.withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["rated_id"])).select(*[docs[c] for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
