"""Deal records into shards of near-equal size through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, for ever. Only the small
map from slots to shards knows sizes: it is planned from the bytes per slot,
stored under a version, and edited when shards drift apart or their number
changes, so a rebalance moves a few whole slots and leaves all other records
where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moistura.llm.tables import read_corpus
from moistura.session import join_path, workspace

#: Virtual slots. Part of the stored layout: changing it moves every record.
SLOTS = 4096
SHARDS = 16


def record_slot() -> Column:
    """The slot of a document: by its id, or by its text where it has none."""
    return F.pmod(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text")), F.lit(SLOTS)).cast("int")


def record_size() -> Column:
    """Bytes that a document takes: its text in UTF-8 and one separator."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """Return (virtual_slot, bytes, records) of all slots in use, at most ``SLOTS`` rows."""
    return docs.groupBy(record_slot().alias("virtual_slot")).agg(
        F.sum(record_size()).alias("bytes"), F.count("*").alias("records"))


def plan_slots(sizes: dict[int, int], shards: int, current: list[int] | None = None) -> list[int]:
    """Choose the shard of every slot so that shards hold near-equal bytes.

    Without a current map, the largest slots are placed first, each on the
    emptiest shard. With one, slots only leave shards that hold more than their
    share (or no longer exist), largest first as long as they fit the excess.
    """
    place, load = [-1] * SLOTS, [0] * shards
    if current:
        share = sum(sizes.values()) / shards
        for slot, shard in enumerate(current):
            if shard < shards:
                place[slot] = shard
                load[shard] += sizes.get(slot, 0)
        for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
            size, shard = sizes.get(slot, 0), place[slot]
            if shard >= 0 and 0 < size <= load[shard] - share:
                place[slot] = -1
                load[shard] -= size
    for slot in sorted((s for s in range(SLOTS) if place[s] < 0), key=lambda s: (-sizes.get(s, 0), s)):
        place[slot] = min(range(shards), key=lambda s: (load[s], s))
        load[place[slot]] += sizes.get(slot, 0)
    return place


def slot_map(spark: SparkSession, place: list[int], version: int) -> DataFrame:
    """The map as a table (version, virtual_slot, shard)."""
    shards = F.split(F.lit(",".join(map(str, place))), ",")
    return spark.range(len(place)).select(F.lit(version).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                          F.get(shards, F.col("id").cast("int")).cast("int").alias("shard"))


def save_map(spark: SparkSession, place: list[int], version: int, folder: str) -> str:
    """Store a version of the map beside earlier ones; a version once written is never changed."""
    path = join_path(folder, f"version-{version}")
    slot_map(spark, place, version).coalesce(1).write.parquet(path)
    return path


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    """Read a stored version of the map as a list from slot to shard."""
    rows = spark.read.parquet(join_path(folder, f"version-{version}")).select("virtual_slot", "shard").collect()
    return [shard for _, shard in sorted(rows)]


def place_records(docs: DataFrame, place: list[int]) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot, virtual_slot) for every row of ``docs``.

    ``slot`` numbers the records of a shard from 0 without gaps: slot after
    slot, by doc_id within one. Null texts count as empty, rows without doc_id
    go by their text, and repeated rows take a place each.
    """
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_sizes(docs).join(F.broadcast(slot_map(docs.sparkSession, place, 0).drop("version")), "virtual_slot") \
        .select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first"))
    return docs.select("doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       record_slot().alias("virtual_slot")) \
        .withColumn("at", F.row_number().over(order) - 1) \
        .join(F.broadcast(first), "virtual_slot") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot"), "virtual_slot")


def write_shards(docs: DataFrame, place: list[int], path: str) -> None:
    """Write the documents as one folder per shard, spread over tasks by slot."""
    docs.withColumn("virtual_slot", record_slot()) \
        .join(F.broadcast(slot_map(docs.sparkSession, place, 0).drop("version")), "virtual_slot") \
        .repartition("virtual_slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the corpus into 16 shards of near-equal bytes under a new stored map."""
    docs = read_corpus(spark, data_dir, "documents")
    place = plan_slots({slot: size for slot, size, _ in slot_sizes(docs).collect()}, SHARDS)
    folder = workspace(spark, "slot_maps", spark.sql("select uuid()").first()[0])
    save_map(spark, place, 1, folder)
    return place_records(docs, load_map(spark, folder, 1)).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
