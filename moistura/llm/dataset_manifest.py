"""A Merkle tree over a table: one hash that changes with any row, and a proof for every row.

Every row becomes a leaf. Leaves stand in a fixed order within their partition
of the table, and runs of ``FANOUT`` neighbours hash into one parent until a
single node is left; the partitions' nodes are joined in the same way into the
root. Each level is a small table of its own: a node finds its siblings in lag
and lead columns at fixed offsets, masked by its slot and the length of its
run, and the first node of a run hashes the parent.

A row's proof lists what its run holds before and after it, level by level. It
is enough to recompute the root from the row alone.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moistura.llm.tables import read_corpus
from moistura.session import reliable_checkpoint

FANOUT = 8
#: Columns of a document that its leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"
#: Neighbouring nodes that one window partition holds; a multiple of the fan-out.
NODES_TOGETHER = FANOUT ** 4


def row_hash(*columns: Column) -> Column:
    """SHA-256 in hex of the columns' values, each as byte count, colon and text; a null is a dash."""
    written = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
               for c in columns]
    return F.sha2(F.concat(*written), 256)


def number_in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``place``, each row's number from 0 in its ``tree``, and ``nodes``, the tree's number of rows.

    Rows are sorted by range over all tasks, so a tree that holds most rows is
    spread like any other. Rows that tie in ``order`` are numbered by where they
    stand in ``rows``.
    """
    at = F.monotonically_increasing_id()
    keys = [F.col(tree).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order], F.col("_given")]
    ranged = reliable_checkpoint(
        rows.withColumn("_given", at).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_given")
        .select("*", F.spark_partition_id().alias("_part"), at.alias("_at")))
    # One row per task and tree: where the tree begins in the task, and how many of its rows earlier tasks hold.
    parts = ranged.groupBy("_part", tree).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("_part").alias("_p"), F.col(tree).alias("_tree"), (before - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(whole).alias("nodes"))
    return ranged.join(parts, (F.col("_part") == F.col("_p")) & F.col(tree).eqNullSafe(F.col("_tree"))) \
        .withColumn("place", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_p", "_tree", "_shift")


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the hashes of a node's run that stand before and after it."""
    near = Window.partitionBy("tree", F.expr(f"place div {NODES_TOGETHER}")).orderBy("place")
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("nodes") - F.col("place") + slot)
    return level.select(
        "*",
        F.concat(*[F.when(slot >= k, F.lag("hash", k).over(near)).otherwise("") for k in range(FANOUT - 1, 0, -1)]).alias("before"),
        F.concat(*[F.when(slot + k < run, F.lead("hash", k).over(near)).otherwise("") for k in range(1, FANOUT)]).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, nodes, hash) of every level, from ``leaves`` up to the last tree's top."""
    levels = [leaves]
    while levels[-1].where("nodes > 1").limit(1).count():
        parents = _with_siblings(levels[-1].where("nodes > 1").select("tree", "place", "nodes", "hash")) \
            .where(F.col("place") % FANOUT == 0) \
            .select("tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
                    F.sha2(F.concat("hash", "after"), 256).alias("hash"))
        levels.append(reliable_checkpoint(parents))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Every tree's last node as (level, tree, hash)."""
    tops = [level.where("nodes = 1").select(F.lit(i).alias("level"), "tree", "hash") for i, level in enumerate(levels)]
    return reduce(DataFrame.union, tops)


def _descend(levels: list[DataFrame], beyond: DataFrame) -> DataFrame:
    """Add to all leaves what ``beyond`` (level, tree, known, steps) holds for their tree, their own steps put before its."""
    below = None
    for i in reversed(range(len(levels))):
        known = beyond.where(F.col("level") == i).select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_parent"), "known", "steps")
        known = known if below is None else known.union(below.select("tree", "place", "known", "steps"))
        own = F.when(F.col("nodes") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(STEPS))
        below = _with_siblings(levels[i]).join(
            known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"place div {FANOUT}") == F.col("_parent"))) \
            .withColumn("steps", F.concat(own, "steps")).drop("_tree", "_parent", "before", "after")
    return below


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to over the steps of its proof."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def build_manifest(rows: DataFrame, leaf: str = "leaf", partition: str = "lang", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to ``rows``, which bring their leaf hashes.

    Leaves stand by ``order``, nulls first, then by their hash, so repeated rows
    each have a leaf and the root does not depend on how the table is stored. A
    null partition is one of its own and comes first. An empty table gives an
    empty manifest. Other columns are kept, but for any that already have the
    name of an added one.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    given = rows.select(F.struct(*kept).alias("_row"), F.col(partition).alias("tree"), F.col(leaf).alias("hash"),
                        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    keys = [f"_o{i}" for i in range(len(order))]
    levels = _levels(reliable_checkpoint(number_in_order(given, "tree", *keys, "hash").drop(*keys)))
    # The partitions' tops are the leaves of one more tree.
    tops = _tops(levels).select(F.lit(0).alias("_all"), "level", F.col("tree").alias("part"), "hash")
    joined = _levels(reliable_checkpoint(number_in_order(tops, "_all", "part").withColumnRenamed("_all", "tree")))
    root = _tops(joined).select("level", "tree", F.col("hash").alias("known"), F.array().cast(STEPS).alias("steps"))
    beyond = _descend(joined, root).select(joined[0]["level"], F.col("part").alias("tree"),
                                           F.struct(F.col("hash").alias("subroot"), F.col("known").alias("root")).alias("known"), "steps")
    return _descend(levels, reliable_checkpoint(beyond)).select("_row.*", "known.*", "steps")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the corpus manifest, and whether a changed copy of it is found out.

    For the trial, texts of documents where 3 divides the CRC-32 of the id are
    lower-cased (A-Z); the others are checked as they are.
    """
    capitals = string.ascii_uppercase
    docs = read_corpus(spark, data_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_hash(*map(F.col, LEAF_COLUMNS)).alias("leaf"),
                         row_hash(*map(F.col, LEAF_COLUMNS[:-1]), changed).alias("seen"))
    proofs = build_manifest(reliable_checkpoint(leaves))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col("seen"), F.col("steps")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
