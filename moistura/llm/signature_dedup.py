"""Find near-identical documents by a multi-index Hamming join of MinHash signatures.

A document's signature holds ``POSITIONS`` MinHash values of its 3-word
shingles, 16 bits each; similar sets differ in few positions. The signature is
split into chunks of ``CHUNK`` positions. If two signatures differ in at most
``MOST_DIFFERENT`` positions, some chunk differs in at most one (pigeonhole), so
every chunk is indexed once for each position left out. Documents that share an
index entry form groups, in which signatures are compared in full.

What is close by signature is then confirmed on the full shingle sets. A set
pair at the required similarity of 0.85 differs in 9 of 60 positions on
average; the chance of more than ``MOST_DIFFERENT`` is below 1 in 100,000.
Both steps search for connections, not pairs: a group of n documents costs at
most n links, and documents already connected need no further comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.components import connected_components
from moistura.llm.tables import in_small_batches, read_corpus
from moistura.llm.words import distinct_grams, mix
from moistura.session import reliable_checkpoint

SHINGLE_WORDS = 3
#: Similarity in percent from which two documents link.
PERCENT = 85
POSITIONS, CHUNK = 60, 5
#: One difference in every chunk is found, and one more anywhere is not.
MOST_DIFFERENT = 2 * (POSITIONS // CHUNK) - 1
#: Signatures, and shingles, that are compared together; larger groups are cut into blocks of this size.
BLOCK_SIGNATURES, BLOCK_SHINGLES = 20_000, 1_000_000
#: Bytes up to which the list of documents to compare is broadcast, at 64 a row, so that all other texts stay where they are.
BROADCAST_BYTES = 64 << 20

_SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
#: Shingles whose hash values are worked out at once.
_SHINGLES_TOGETHER = 1 << 16


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit MinHash values per set; sets hold 64-bit hashes and are not empty."""
    out, done = np.empty((len(sets), POSITIONS), dtype=np.uint16), 0
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    while done < len(sets):
        upto = done + max(1, int(np.searchsorted(np.cumsum(sizes[done:]), _SHINGLES_TOGETHER)))
        joined = np.concatenate(sets[done:upto])
        starts = np.cumsum(sizes[done:upto]) - sizes[done:upto]
        for i, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((joined ^ seed) * seed, starts)
            out[done:upto, i] = mix(least) >> np.uint64(48)
        done = upto
    return out


def index_entries(signature: np.ndarray) -> np.ndarray:
    """Per signature its index entries: for every chunk, one with each of its positions left out."""
    values = mix(signature.astype(np.uint64) + (np.arange(1, POSITIONS + 1, dtype=np.uint64) << np.uint64(16)))
    chunks = values.reshape(len(signature), -1, CHUNK)
    # A sum over the others; the position left out is part of the entry's name.
    rest = chunks.sum(axis=2, keepdims=True, dtype=np.uint64) - chunks
    return mix(rest.reshape(len(signature), POSITIONS) + _SEEDS).view(np.int64)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set's size, a key that equal sets share, and the signature."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(distinct_grams(batch["text"].tolist(), words))
            filled = np.array([len(x) > 0 for x in sets], dtype=bool)
            found = np.full(len(sets), None, dtype=object)
            found[filled] = [row.tobytes() for row in signatures([x for x in sets if len(x)])] if filled.any() else []
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(x) for x in sets], "signature": found,
                                "set_key": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]})

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, n long, signature binary, set_key binary")


def _groups(distinct: DataFrame) -> DataFrame:
    """Rows (leader, doc_id): every index entry's documents beside the least of them."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entries = index_entries(np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(-1, POSITIONS))
            yield pd.DataFrame({"entry": entries.ravel(), "doc_id": np.repeat(batch["doc_id"].to_numpy(), POSITIONS)})

    entries = reliable_checkpoint(distinct.select("doc_id", "signature").mapInPandas(enter, "entry long, doc_id long"))
    shared = entries.groupBy("entry").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    return entries.join(shared.select("entry", "leader"), "entry").select("leader", "doc_id").distinct()


def signatures_near(rows: pd.DataFrame, percent: int) -> Callable[[int], np.ndarray]:
    """A function that tells which rows are close to a given one by signature and size."""
    signature = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint16).reshape(-1, POSITIONS)
    n = rows["n"].to_numpy()
    return lambda i: ((signature != signature[i]).sum(axis=1) <= MOST_DIFFERENT) \
        & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))


def sets_near(rows: pd.DataFrame, words: int, percent: int) -> Callable[[int], np.ndarray]:
    """A function that tells which rows' shingle sets have the required similarity to that of a given one."""
    sets = list(distinct_grams(rows["text"].tolist(), words))
    n = np.array([len(x) for x in sets])
    ends, filled = np.cumsum(n), n > 0
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)

    def near(i: int) -> np.ndarray:
        mine = shingle[ends[i] - n[i]:ends[i]]
        marked[mine] = True
        common = np.zeros(len(n), dtype=np.int64)
        common[filled] = np.add.reduceat(marked[shingle], (ends - n)[filled], dtype=np.int64)
        marked[mine] = False
        return (common > 0) & (100 * common >= percent * (n + n[i] - common))

    return near


def spanning_links(near: Callable[[int], np.ndarray], size: int) -> list[tuple[int, int]]:
    """Links that connect all of ``size`` items that are connected, one fewer than there are in a component."""
    reached, links = np.zeros(size, dtype=bool), []
    for start in range(size):
        if reached.all():
            break
        if reached[start]:
            continue
        reached[start], open_ = True, [start]
        while open_ and not reached.all():
            i = open_.pop()
            found = np.flatnonzero(near(i) & ~reached)
            reached[found] = True
            open_ += found.tolist()
            links += [(i, j) for j in found.tolist()]
    return links


def _compare(units: DataFrame, values: DataFrame, kernel: Callable[[pd.DataFrame], Callable], limit: int) -> DataFrame:
    """Links (a, b) among the documents of every unit (group, one, two).

    Rows have a ``label`` in units that compare two blocks of one group: there,
    only rows that are ``loose`` are compared, with those of other labels.
    """
    units = reliable_checkpoint(units)
    rows, weight = units.agg(F.count("*"), F.sum("weight")).first()
    tasks = -(-(weight or 1) // limit)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        part = part.sort_values(["group", "one", "two", "doc_id"], ignore_index=True)
        keys = part[["group", "one", "two"]].to_numpy()
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        for start, end in zip(edges, [*edges[1:], len(part)]):
            if end - start == 1:
                continue
            unit = part.iloc[start:end]
            ids, near = unit["doc_id"].to_numpy(), kernel(unit)
            if unit["two"].iloc[0] < 0:
                found += [(ids[i], ids[j]) for i, j in spanning_links(near, len(ids))]
                continue
            labels = unit["label"].to_numpy()
            for i in np.flatnonzero(unit["loose"]):
                close = np.flatnonzero(near(i) & (labels != labels[i]))
                found += [(ids[i], ids[close[k]]) for k in np.unique(labels[close], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    if rows * 64 <= BROADCAST_BYTES:
        units = F.broadcast(units)
    return values.join(units, "doc_id").withColumn("task", F.pmod(F.xxhash64("group", "one", "two"), F.lit(tasks))) \
        .groupBy("task").applyInPandas(search, "a long, b long")


def _connect(members: DataFrame, values: DataFrame, kernel: Callable[[pd.DataFrame], Callable], limit: int) -> DataFrame:
    """Links that connect what is connected within every group of ``members`` (group, doc_id, weight).

    A group's number is that of its first document. Groups heavier than
    ``limit`` are cut into blocks, each with the first document added. Most of
    such a group is then connected; only the rest still meets all its blocks.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.sum("weight") / limit).alias("blocks"))
    placed = reliable_checkpoint(members.join(sizes, "group").withColumn("one", F.pmod(F.xxhash64("doc_id"), "blocks")))
    unit = ["group", "one", "two", "doc_id", "weight", "loose", "label"]
    alone = placed.withColumns({"two": F.lit(-1).cast("long"), "loose": F.lit(True), "label": F.lit(0).cast("long")})
    first = alone.where("doc_id = group and blocks > 1") \
        .withColumn("one", F.explode(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("one"))))
    links = reliable_checkpoint(_compare(alone.select(*unit).union(first.select(*unit)), values, kernel, limit))
    large = placed.where("blocks > 1")
    if not large.limit(1).count():
        return links
    labels = connected_components(links).withColumnRenamed("component", "label")
    large = large.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    main = labels.select(F.col("node").alias("group"), F.col("label").alias("main"))
    large = reliable_checkpoint(large.join(main, "group", "left").withColumn("loose", F.col("label") != F.coalesce("main", "group")))
    rest = large.where("loose")
    parts = rest.groupBy("group").agg(F.ceil(F.sum("weight") / limit).alias("parts"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    # Loose documents go to every block of their group, and every block to all parts of the loose ones.
    loose = rest.join(parts, "group").withColumn("one", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("two", upto("blocks"))
    others = large.join(parts, "group").withColumn("two", F.col("one")).withColumn("one", upto("parts")).withColumn("loose", F.lit(False))
    return links.union(_compare(loose.select(*unit).union(others.select(*unit)), values, kernel, limit))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id: long, text).

    ``component_id`` is the least doc_id reachable over links, and ``kept`` marks
    the document that has it. A text of fewer than ``words`` words has one
    shingle, the whole of it; an empty or null text has none and links with
    nothing. Repeated rows get equal results; rows that share a doc_id but not
    the text are each judged by their own. A row without doc_id links with nothing and has a null component and
    ``kept``. Columns other than doc_id and text are ignored.
    """
    docs = in_small_batches(docs)
    sets = reliable_checkpoint(_describe(docs, words))
    filled = sets.where("n > 0 and doc_id is not null")
    distinct = reliable_checkpoint(filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                                 F.first("signature").alias("signature")))
    groups = _groups(distinct).select(F.col("leader").alias("group"), "doc_id", F.lit(1).cast("long").alias("weight"))
    near = connected_components(_connect(groups, distinct.select("doc_id", "n", "signature"),
                                         lambda rows: signatures_near(rows, percent), BLOCK_SIGNATURES))
    clusters = near.select(F.col("component").alias("group"), F.col("node").alias("doc_id")) \
        .join(distinct.select("doc_id", F.col("n").alias("weight")), "doc_id")
    texts = docs.select("doc_id", "text")
    if filled.groupBy("doc_id").count().where("count > 1").limit(1).count():
        texts = texts.distinct()
    links = _connect(clusters, texts, lambda rows: sets_near(rows, words, percent), BLOCK_SHINGLES)
    components = connected_components(links)
    return sets.join(distinct.select("set_key", F.col("doc_id").alias("first_copy")), "set_key", "left") \
        .join(components.withColumnRenamed("node", "first_copy"), "first_copy", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_copy", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with its group of near-identical ones."""
    return drop_near_copies(read_corpus(spark, data_dir, "documents"))
