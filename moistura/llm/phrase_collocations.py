"""Find phrases whose words occur together far more often than by chance, per language.

Phrase counts come from a suffix tree of all texts, cut off below
``PHRASE_WORDS`` words and built in independent parts:

1. Two scans estimate how often words and word pairs occur, then runs of three
   frequent words. The estimates are never too low, so a suffix can be cut
   where its words stop being frequent, and most shrink to a word or two.
2. A third scan writes the cut suffixes, equal ones added up: the tree's
   leaves, dealt into slots by their first two words. Slots are grouped so that
   a group fits a memory budget.
3. Every group sorts its leaves into subtrees. A phrase's count is the total of
   the leaves below its node, and the root's total counts all words.

Counts are exact. Scores compare a phrase with its parts, all of which are
nodes of the same tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moistura.llm.tables import in_small_batches, read_corpus
from moistura.llm.words import located_words, mix, slices
from moistura.session import reliable_checkpoint

PHRASE_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
#: Bytes that part words, and those of them that also end a piece of text, over which no phrase runs.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BREAKS = PIECE_ENDS | np.isin(np.arange(256), [0x09, 0x20])
#: Words whose counts or leaves a task adds up before it writes them.
WORDS_TOGETHER = 2_000_000
#: Bytes of text per part of the estimates and per slot of leaves, and leaves per group of subtrees.
ESTIMATE_BYTES, SLOT_BYTES, GROUP_LEAVES = 32 << 20, 4 << 20, 250_000
#: Bits of the filter of frequent words and pairs. A full filter lets more suffixes through but never changes a count.
FILTER_BITS = 27
#: Languages up to which their word totals are broadcast.
BROADCAST_LANGUAGES = 10_000


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Of some texts of one language at a time: (language, its key, bytes, places of words, keys of words and of pairs).

    A key stands for a word or pair in its language; a word whose successor is
    in another piece or text has the pair key 0.
    """
    for batch in batches:
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)
            for part in slices(texts.tolist()):
                data, starts, ends, hashes, _ = located_words(part, BREAKS)
                if len(starts):
                    ended = np.cumsum(PIECE_ENDS[data], dtype=np.int32)
                    joined = np.append(ended[starts[1:]] == ended[starts[:-1]], False)
                    singles = mix(hashes + seed)
                    pairs = mix(singles + np.append(hashes[1:], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15))
                    yield lang, seed, data, starts, ends, singles, np.where(joined, pairs, np.uint64(0))


def _often(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter holds."""
    bits = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (table[bits >> 6] >> (bits & 63) & 1).astype(bool) & (keys > 0)


def _triples(table: np.ndarray, singles: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Keys of runs of three words of which both pairs are frequent, else 0."""
    often = _often(table, pairs)
    return np.where(often & np.append(often[1:], False), mix(pairs + np.append(pairs[1:], np.uint64(0)) * np.uint64(31)), np.uint64(0))


def _frequent(texts: DataFrame, least: int, size: int, pairs_known: np.ndarray | None = None) -> np.ndarray:
    """A bit filter of all words and pairs, or runs of three, that may occur ``least`` times: 16 MB whatever the corpus."""
    parts = max(1, -(-size // ESTIMATE_BYTES))
    shared = texts.sparkSession.sparkContext.broadcast(pairs_known)

    def written(keys: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        cuts = np.searchsorted(keys, (np.arange(1, parts) * ((1 << 32) // parts)).astype(np.uint32))
        return pd.DataFrame({"part": np.arange(parts), "words": [x.tobytes() for x in np.split(keys, cuts)],
                             "counts": [x.astype(np.uint32).tobytes() for x in np.split(counts, cuts)]})

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, words, table = [], 0, shared.value
        for *_, singles, pairs in _suffixes(batches):
            found = (singles, pairs) if table is None else (_triples(table, singles, pairs),)
            waiting += [(keys[keys > 0] >> np.uint64(32)).astype(np.uint32) for keys in found]
            words += len(singles)
            if words >= WORDS_TOGETHER:
                yield written(waiting)
                waiting, words = [], 0
        if waiting:
            yield written(waiting)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in rows["words"]])
        counts = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in rows["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
        often = keys[firsts][np.add.reduceat(counts, firsts, dtype=np.int64) >= least] if len(keys) else keys
        bits = np.unique(often >> np.uint32(32 - FILTER_BITS)).astype(np.int64)
        return pd.DataFrame({"place": bits >> 6, "bit": np.int64(1) << (bits & 63)})

    found = texts.mapInPandas(estimate, "part long, words binary, counts binary") \
        .groupBy("part").applyInPandas(add_up, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[found["place"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return table


def _leaves(texts: DataFrame, least: int) -> DataFrame:
    """The cut suffixes, many to a row: (slot, langs, words, n).

    All suffixes of a language that start with a rare word are one leaf without words.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = np.uint64(max(1, -(-size // SLOT_BYTES)))
    pairs_known = _frequent(texts, least, size)
    shared = texts.sparkSession.sparkContext.broadcast((pairs_known, _frequent(texts, least, size, pairs_known)))

    def written(some: list[tuple]) -> pd.DataFrame:
        langs, texts, firsts, lasts, keys, places = zip(*some)
        keys, first, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        before = np.cumsum([0] + [len(x) for x in firsts])
        owner = np.searchsorted(before, first, side="right") - 1
        words = [b" ".join(texts[i][a:b].split()).decode()
                 for i, a, b in zip(owner, np.concatenate(firsts)[first], np.concatenate(lasts)[first])]
        slot = np.concatenate(places)[first]
        order = np.argsort(slot, kind="stable")
        found, starts = np.unique(slot[order], return_index=True)
        split = lambda values: np.split(np.asarray(values)[order], starts[1:])
        return pd.DataFrame({"slot": found, "langs": split(np.array(langs, dtype=object)[owner]),
                             "words": split(np.array(words, dtype=object)), "n": split(count)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs_known, triples_known = shared.value
        waiting, held = [], 0
        for lang, seed, data, starts, ends, singles, pairs in _suffixes(batches):
            n = len(starts)
            depth = _often(pairs_known, singles).astype(np.int8)
            depth[(depth == 1) & _often(pairs_known, pairs)] = 2
            goes_on = _often(triples_known, _triples(pairs_known, singles, pairs))
            key = np.where(depth == 2, pairs, np.where(depth == 1, singles, seed))
            place = (key % slots).astype(np.int64)
            for k in range(2, PHRASE_WORDS):
                at = np.flatnonzero((depth[:-k] == k) & goes_on[k - 2:n - 2])
                depth[at] += 1
                key[at] = mix(key[at] * np.uint64(31) + singles[at + k])
            last = ends[np.arange(n) + np.maximum(depth, 1) - 1]
            waiting.append((lang, data.tobytes(), starts.astype(np.int32), np.where(depth, last, starts).astype(np.int32), key, place.astype(np.int32)))
            held += n
            if held >= WORDS_TOGETHER:
                yield written(waiting)
                waiting, held = [], 0
        if waiting:
            yield written(waiting)

    return reliable_checkpoint(texts.mapInPandas(cut, "slot long, langs array<string>, words array<string>, n array<long>"))


def _subtrees(leaves: pd.DataFrame, least: int) -> pd.DataFrame:
    """All nodes of some subtrees with at least ``least`` suffixes below them; those at depths 0 and 1 may go on elsewhere."""
    langs, counts = np.concatenate(leaves["langs"].to_list()), np.concatenate(leaves["n"].to_list())
    split = [words.split(" ") if words else [] for some in leaves["words"] for words in some]
    depth = np.array([len(words) for words in split])
    codes = np.zeros((len(split), PHRASE_WORDS + 1), dtype=np.int64)
    codes[:, 0] = pd.factorize(langs)[0]
    flat = pd.factorize(np.array([word for words in split for word in words], dtype=object))[0]
    codes[np.repeat(np.arange(len(split)), depth), np.concatenate([np.arange(1, d + 1) for d in depth]) if len(flat) else []] = flat + 1
    order = np.lexsort(codes.T[::-1])
    codes, depth, counts = codes[order], depth[order], counts[order]
    changed = np.zeros(len(order), dtype=bool)
    changed[:1] = True
    nodes = []
    for d in range(PHRASE_WORDS + 1):
        changed[1:] |= codes[1:, d] != codes[:-1, d]
        firsts = np.flatnonzero(changed)
        totals = np.add.reduceat(counts, firsts)
        kept = (depth[firsts] >= d) & ((totals >= least) | (d < 2))
        # Leaves that end above this depth sort first and stand apart as a run of their own.
        nodes.append(pd.DataFrame({"lang": langs[order[firsts[kept]]],
                                   "words": [split[order[i]][:d] for i in firsts[kept]], "n": totals[kept]}))
    return pd.concat(nodes, ignore_index=True)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Return (lang, words: array, n): every phrase of up to ``PHRASE_WORDS`` words that occurs ``least`` times.

    A phrase without words counts all words of its language. Phrases lie within
    pieces of text between punctuation marks or line ends; A-Z are lower-cased.
    A null language is ``und``; a null or empty text has no words. Columns other
    than lang and text are ignored.
    """
    texts = in_small_batches(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    leaves = _leaves(texts, least)
    # The first two words are hashed, so slots are of like size; neighbours share a group up to its budget.
    slots, total = leaves.agg(F.max("slot") + 1, F.sum(F.size("words"))).first()
    groups = min(slots or 1, -(-(total or 1) // GROUP_LEAVES))
    return leaves.groupBy(F.expr(f"slot * {groups} div {slots or 1}").alias("group")).applyInPandas(
        lambda rows: _subtrees(rows, least), "lang string, words array<string>, n long") \
        .groupBy("lang", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("words") == 0))


def score_collocations(phrases: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """Rank phrases of two or more words by how much more often they occur than their parts suggest.

    Takes what ``count_phrases`` returns. A phrase is cut in two where that
    gives the lowest score, floor(1000 * a * n / (l * r)) for its count a, the
    parts' counts l and r and all n words of the language. Phrases that only
    occur inside one longer phrase are left out. Returns (lang, rank, phrase, a,
    l, r, n, score), the first ``top`` of every language; ties go by count, then
    by the phrase's bytes.
    """
    phrases = reliable_checkpoint(phrases)
    count = phrases.where("size(words) > 0")
    long = count.where("size(words) > 2")
    # A longer phrase is as frequent only if one that is longer by a word is.
    inside = reduce(DataFrame.union, [long.select("lang", F.slice("words", start, F.size("words") - 1).alias("words"), "n") for start in (1, 2)])
    kept = count.where("size(words) > 1").join(inside.distinct(), ["lang", "words", "n"], "left_anti")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))) \
        .select("lang", "words", F.col("n").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    words = phrases.where("size(words) = 0").select("lang", F.col("n").alias("all"))
    if words.count() <= BROADCAST_LANGUAGES:
        words = F.broadcast(words)
    # Decimals of 38 digits hold the products, which may pass 64 bits.
    wide = {name: F.col(name).cast("decimal(18,0)") for name in ("a", "all", "l", "r")}
    scored = cuts.join(count.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(count.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(words, "lang") \
        .withColumn("above", wide["a"] * wide["all"] * F.lit(1000)).withColumn("below", wide["l"] * wide["r"]) \
        .groupBy("lang", "words", "a", F.col("all").alias("n")).agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return score_collocations(count_phrases(read_corpus(spark, data_dir, "documents")))
