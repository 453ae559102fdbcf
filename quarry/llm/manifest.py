"""A Merkle manifest of a table: one hash for the whole table, and for every row a proof that it belongs to it.

Rows are leaves, numbered in order within their group. The binary digits of a row's number are columns, and
grouping by fewer and fewer of them, the lowest digit first, turns pairs of nodes into their parent, which
nests its children as structs. A block of 2**DIGITS leaves so becomes one row with its whole subtree; the tops
of the blocks are the leaves of the next round, and the groups' roots those of the last one. On the way back
each block is unfolded: every node gives its children the path they need. So a block's size bounds every row,
and no proof is put together by joining nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sequence_in_group
from quarry.session import stored
from quarry.tables import table

DIGITS = 10
_PATH = "array<struct<sibling: string, on_left: boolean>>"


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block: ``part``, ``size`` (nodes in that part), ``block``, ``hash`` and ``kids``, its subtree."""
    digits = [F.expr(f"cast(shiftright(rank, {k}) & 1 as int)").alias(f"d{k}") for k in range(DIGITS)]
    block = F.shiftright("rank", DIGITS).alias("block")
    level = nodes.select("part", "size", block, *digits, "hash", F.col("held").alias("kids")).repartition("part", "block")
    for k in range(DIGITS):
        left = [f"d{i}" for i in range(k + 1, DIGITS)]
        kids = F.array_sort(F.collect_list(F.struct(f"d{k}", "hash", "kids")))
        level = level.groupBy("part", "size", "block", *left).agg(kids.alias("kids"))
        # A part that one node already stands for isn't hashed any further.
        joined = F.when(F.col("size") > 2**k, F.sha2(F.array_join("kids.hash", ""), 256)).otherwise(F.col("kids")[0]["hash"])
        level = level.withColumn("hash", joined)
    return level


def _unfolded(blocks: DataFrame) -> DataFrame:
    """One row per leaf of each block: ``hash``, ``held``, ``part``, ``top`` and ``path``, the block's own after the steps inside."""
    def below(kid: Column, i: Column) -> Column:
        step = F.struct(F.get("kids", 1 - i)["hash"].alias("sibling"), (i == 1).alias("on_left"))
        path = F.when(F.col("hashed"), F.concat(F.array(step), "path")).otherwise(F.col("path"))
        return F.struct(kid["hash"].alias("hash"), kid["kids"].alias("kids"), path.alias("path"))

    for k in reversed(range(DIGITS)):
        blocks = blocks.withColumn("hashed", F.col("size") > 2**k)
        blocks = blocks.select("part", "size", "top", F.explode(F.transform("kids", below)).alias("node")).select("part", "size", "top", "node.*")
    return blocks.select("part", "hash", F.col("kids").alias("held"), "path", "top")


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every round, from ``nodes`` (``part``, ``size``, ``rank``, ``hash``, ``held``) on, and the top of each
    part. ``largest`` is the size of the largest part."""
    rounds = []
    while True:
        rounds.append(nodes)
        nodes = stored(_rolled_up(nodes).select("part", F.ceil(F.col("size") / 2**DIGITS).alias("size"), F.col("block").alias("rank"),
                                                "hash", F.col("block").alias("held")), "block-hashes")
        if largest <= 2**DIGITS:
            return rounds, nodes
        largest = -(-largest // 2**DIGITS)


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the first round with its path; ``tops`` has the path from each part's top on, as ``held`` 0."""
    for nodes in reversed(rounds):
        above = tops.select(F.col("part").alias("of_part"), F.col("held").alias("of_block"), "path", "top")
        blocks = _rolled_up(nodes)
        tops = _unfolded(blocks.join(above, (blocks["part"] == above["of_part"]) & (blocks["block"] == above["of_block"])))
    return tops


def merkle_manifest(rows: DataFrame, fields: Sequence[str], group: str = "lang", order: str = "doc_id",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``rows``: ``order``, the columns ``keep``, ``leaf`` (the hash of ``fields``), ``subroot`` (of
    its ``group``), ``root`` (of the table) and ``path``, the steps from the leaf to the root: a ``sibling``'s hash, null
    for a node without one, and whether it stands ``on_left``.

    Leaves stand in ascending ``order`` within their group, ties by their hash, and groups in order of their text; null
    comes first in both. On each level every two neighbours are hashed into one, and a last one without a partner
    by itself, until one is left. Repeated rows are leaves of their own; an empty table gives no rows.
    """
    held = F.struct(F.col(order).alias("at"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)])
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = stored(rows.select(part.alias("part"), F.col(order).alias("at"), row_hash([F.col(f) for f in fields]).alias("hash"),
                                held.alias("held")), "leaves")
    numbered = _numbered(leaves, ["part"], ["at", "hash"])
    rounds, subroots = _climb(numbered, numbered.agg(F.max("size")).first()[0] or 0)
    groups = _numbered(subroots.select(F.lit("").alias("part"), "hash", F.col("part").alias("held")), [], ["held"])
    upper, root = _climb(groups, groups.count())
    start = root.select("part", "held", F.array().cast(_PATH).alias("path"), F.struct(F.col("hash").alias("root")).alias("top"))
    start = _descend(upper, start).select(F.col("held").alias("part"), F.lit(0).cast("long").alias("held"), "path",
                                          F.struct(F.col("hash").alias("subroot"), "top.root").alias("top"))
    return _descend(rounds, start).select(F.col("held.at").alias(order), *[F.col(f"held.keep{i}").alias(c) for i, c in enumerate(keep)],
                                          F.col("hash").alias("leaf"), "top.subroot", "top.root", "path")


def _numbered(nodes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return sequence_in_group(nodes, keys, order, "rank", "size").withColumn("rank", F.col("rank") - 1)


def proof_hash(path: Column) -> Column:
    """One hash for all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: step["sibling"]), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; equal to the table's root only for the row as it was."""
    def up(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["on_left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(path, leaf, up)


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which about every seventh row has one character too many
    on record: ``folded_root`` is the root that the copy's row leads to, and ``verified`` says whether it is right."""
    docs = table(spark, tables, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    longer = [(F.col(f).cast("long") + 1) if f == "n_chars" else F.col(f) for f in FIELDS]
    found = merkle_manifest(docs.withColumn("copy", F.when(changed, row_hash(longer))), FIELDS, keep=["copy"])
    root = folded(F.coalesce("copy", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"), root.alias("folded_root"),
                        (root == F.col("root")).alias("verified"))
