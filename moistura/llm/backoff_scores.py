"""Score documents with a bigram language model of the rest of the corpus.

Scores follow the stupid backoff scheme (Brants et al., 2007): a word's score
is the share of its predecessor's occurrences that it follows; if no other
document has the pair, it is its own share of all words, times a penalty. Pair
counts leave out the scored document itself, so a text isn't taken for fluent
because it is its own evidence.

Every word counts as itself, however many there are. Pairs of the most frequent
words are counted in one small table and scored where the text is read. All
other pairs are exploded, partitioned by hash, met with their counts there and
summed per document. A word too rare for the broadcast list is counted in the
partition that receives all its occurrences; a pair of two such words goes to
both. No pair or rare word is frequent enough to make a partition much larger
than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moistura.llm.frequent import most_frequent
from moistura.llm.tables import in_small_batches, read_corpus
from moistura.llm.words import counted, mix, slices, word_hashes
from moistura.session import reliable_checkpoint

#: Most frequent words, whose counts are broadcast; all others are counted where their pairs meet.
LISTED = 1 << 16
#: Words whose pairs are counted in the small table.
FREQUENT = 512
BACKOFF = 0.4
#: Parts into which keys are hashed at least, and words per part beyond that, so that tasks stay bounded. Rows of one part travel together,
#: which takes half the space of single rows.
LEAST_PARTS, PART_WORDS = 1 << 12, 1_000_000
#: Rows gathered before they are handed on.
GATHERED_ROWS = 400_000


def _word_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The most frequent words as (hash, count) rows by count, and the number of all words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, n in counted(word_hashes(part)[0] for batch in batches for part in slices(batch["text"].tolist())):
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    counts = reliable_checkpoint(
        docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return most_frequent(counts, LISTED), counts.agg(F.sum("n")).first()[0] or 0


class WordCodes:
    """Codes of words: listed ones are numbered from 0 by frequency, all others have a negative hash."""

    def __init__(self, counts: np.ndarray, total: int):
        self.counts, self.total = counts[:, 1], max(1, total)
        hashes = np.ascontiguousarray(counts[:, 0]).view(np.uint64)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]

    def code(self, hashes: np.ndarray) -> np.ndarray:
        others = (hashes | np.uint64(1 << 63)).view(np.int64)
        if not len(self.hashes):
            return others
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], others)

    def pairs(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: its words, and the first words, second words and counts of its distinct pairs."""
        for part in slices(texts):
            hashes, offsets = word_hashes(part)
            codes = self.code(hashes)
            keys = mix(codes[:-1].view(np.uint64)) + codes[1:].view(np.uint64)
            for start, end in zip(offsets[:-1], offsets[1:]):
                _, at, n = np.unique(keys[start:max(start, end - 1)], return_index=True, return_counts=True)
                yield codes[start:end], codes[start + at], codes[start + at + 1], n


def _is_frequent(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (np.minimum(first, second) >= 0) & (np.maximum(first, second) < FREQUENT)


def _frequent_pair_counts(docs: DataFrame, counted_words) -> np.ndarray:
    """How often each pair of frequent words occurs, as a square table."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = np.zeros(FREQUENT * FREQUENT, dtype=np.int64), WordCodes(*counted_words.value)
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                hashes, offsets = word_hashes(part)
                words = known.code(hashes)
                within = np.ones(len(words) + 1, dtype=bool)
                within[offsets] = False  # no pair spans two texts
                first, second = words[:-1], words[1:]
                often = _is_frequent(first, second) & within[1:len(words)]
                table += np.bincount(first[often] * FREQUENT + second[often], minlength=len(table))
        cells = np.flatnonzero(table)
        yield pd.DataFrame({"cell": cells, "n": table[cells]})

    table = np.zeros(FREQUENT * FREQUENT, dtype=np.int64)
    counted = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[counted["cell"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy()
    return table


def _addressed(words: np.ndarray, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Columns (key, other, ends, n) of the rows that score these pairs, and the first word if it isn't listed.

    Two listed words have their pair as key. A word that isn't listed is the key
    of all its pairs; ``ends`` marks those that end in it, which together with
    the texts that begin with it (``other`` is LISTED) are all its occurrences.
    """
    listed, ends, starts = (first >= 0) & (second >= 0), second < 0, first < 0
    begins = words[:1][words[:1] < 0]
    one = np.ones(len(begins), dtype=np.int64)
    return [np.concatenate([first[listed] * LISTED + second[listed], second[ends], first[starts], begins]),
            np.concatenate([0 * first[listed], first[ends], second[starts], LISTED * one]),
            np.concatenate([listed[listed], ends[ends], ~starts[starts], one > 0]),
            np.concatenate([n[listed], n[ends], n[starts], one])]


def _packed(rows: list[tuple], parts: int) -> pa.RecordBatch:
    """The rows of some documents as one row of lists per part, each document's own figures on its first row."""
    ids, columns, words, settled = zip(*rows)
    sizes = [len(c[0]) for c in columns]
    first = np.cumsum([0, *sizes[:-1]])
    key, other, ends, n = (np.concatenate(c) for c in zip(*columns))
    n_words, own = np.zeros(len(key), dtype=np.int64), np.zeros(len(key))
    n_words[first], own[first] = words, settled
    part = (mix(key.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(starts, len(key)), pa.int32())
    halves = key[order].view(np.int32)  # small keys leave the high half 0, which compresses well only on its own
    document = pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes)[order]))
    lists = {"doc_id": document, "low": halves[0::2], "high": halves[1::2], "other": other[order], "ends": ends[order],
             "n": n[order], "n_words": n_words[order], "settled": own[order]}
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(parts)} | {name: pa.ListArray.from_arrays(offsets, pa.array(x)) for name, x in lists.items()})


def score_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, score): the mean natural logarithm of the scores of a document's words.

    Higher is more like the rest of the corpus. A first word is scored by its
    share of all words. Texts without words, null ones too, have a null score.
    Rows with equal doc_id are scored together as one document, and so are all
    rows without one. Other columns are ignored.
    """
    docs = in_small_batches(docs)
    context = docs.sparkSession.sparkContext
    # Arrays only: a broadcast object of this module's class could not be read where the package is not installed.
    counted_words = context.broadcast(_word_counts(docs))
    known = WordCodes(*counted_words.value)
    parts = max(LEAST_PARTS, known.total // PART_WORDS)
    frequent = context.broadcast(_frequent_pair_counts(docs, counted_words))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = WordCodes(*counted_words.value), frequent.value
        counts = np.log(known.counts)
        share = counts - np.log(known.total)
        rows: list[tuple] = []
        gathered = 0
        for batch in batches:
            for doc_id, (words, first, second, n) in zip(batch["doc_id"].to_pylist(), known.pairs(batch["text"].to_pylist())):
                often = _is_frequent(first, second)
                a, b, times = first[often], second[often], n[often]
                others = table[a * FREQUENT + b] - times
                scores = np.where(others > 0, np.log(np.maximum(others, 1)) - counts[a], np.log(BACKOFF) + share[b])
                # One row holds what is settled here; its key is no real one and differs between documents.
                own = (-1 - abs(doc_id or 0), 0, False, 0)
                columns = [np.append(x, c) for x, c in zip(own, _addressed(words, first[~often], second[~often], n[~often]))]
                rows.append((doc_id, columns, len(words), (scores * times).sum() + share[words[:1][words[:1] >= 0]].sum()))
                gathered += len(columns[0])
                if gathered >= GATHERED_ROWS:
                    yield _packed(rows, parts)
                    rows, gathered = [], 0
        if rows:
            yield _packed(rows, parts)

    exploded = docs.select("doc_id", "text").mapInArrow(
        explode, "part long, doc_id array<long>, low array<int>, high array<int>, other array<long>, ends array<boolean>, "
                 "n array<long>, n_words array<long>, settled array<double>") \
        .repartition("part").selectExpr("part", "inline(arrays_zip(doc_id, low, high, other, ends, n, n_words, settled))") \
        .withColumn("key", F.expr("shiftleft(cast(high as long), 32) | (cast(low as long) & 4294967295)"))
    listed = docs.sparkSession.createDataFrame(
        pd.DataFrame({"word": np.arange(len(known.counts)), "count": np.log(known.counts)}), "word long, count double")
    first = F.broadcast(listed.select(F.col("word").alias("first"), F.col("count").alias("first_count")))
    second = F.broadcast(listed.select(F.col("word").alias("second"), F.col("count").alias("second_count")))
    occurrences = F.ln(F.sum(F.when(F.col("ends"), F.col("n"))).over(Window.partitionBy("part", "key")))
    others = F.sum("n").over(Window.partitionBy("part", "key", "other", "ends")) - F.col("n")
    total, seen = F.lit(float(np.log(known.total))), F.col("others") > 0
    share = F.coalesce("second_count", "occurrences") - total
    # Of two words that aren't listed, each is counted elsewhere: the row of the first adds only what its count is needed for.
    both = (F.col("key") < 0) & (F.col("other") < 0)
    score = F.when(F.col("n") == 0, F.col("settled")).otherwise(F.col("n") * (
        F.when(F.col("other") == LISTED, share)
        .when(both & ~F.col("ends"), F.when(seen, -F.col("occurrences")).otherwise(0.0))
        .when(seen, F.ln("others") - F.when(both, 0.0).otherwise(F.coalesce("first_count", "occurrences")))
        .otherwise(F.lit(float(np.log(BACKOFF))) + share)))
    return exploded.withColumn("occurrences", occurrences).withColumn("others", others) \
        .withColumn("first", F.expr(f"case when key >= 0 then key div {LISTED} when ends then other else key end")) \
        .withColumn("second", F.expr(f"case when key >= 0 then key % {LISTED} when ends then key else other end")) \
        .join(first, "first", "left").join(second, "second", "left") \
        .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum(score).alias("total")) \
        .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document against the rest of the corpus."""
    return score_documents(read_corpus(spark, data_dir, "documents"))
