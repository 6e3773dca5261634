"""Find benchmark questions and answers that leaked into training documents.

All windows of ten consecutive benchmark words go into one Aho-Corasick
automaton, and each document is read through it once. Texts are compared as
lower-cased words only; hits are kept as word places and can be mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.tables import in_small_batches, read_corpus

WINDOW_WORDS = 10
#: Benchmark text that one automaton holds; more is matched automaton by automaton in the same pass over the documents.
AUTOMATON_CHARS = 20_000_000

#: Bytes of words: digits, letters (A-Z as a-z) and everything beyond ASCII; all else becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalize(text: str | None) -> str:
    """The words between single spaces, with a space at both ends."""
    words = text.encode().translate(_WORD_BYTES).split() if isinstance(text, str) else []
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def build_automaton(items: list[tuple[object, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton over all word windows of the items, each with its length and the ids that contain it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normalize(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(" " + " ".join(part) + " ", (len(part), set()))[1].add(str(item_id))
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key, value)
    if found:
        automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Places of hit words in a normalized text, ascending, and the ids of the items found."""
    hits = [(end, *value) for end, value in automaton.iter(text)] if len(automaton) else []
    if not hits:
        return np.empty(0, dtype=np.int64), set()
    spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), dtype=np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _, _ in hits])
    places = {place for end, (_, n, _) in zip(ends.tolist(), hits) for place in range(end - n, end)}
    return np.array(sorted(places)), set().union(*(ids for _, _, ids in hits))


def character_spans(text: str, places: list[int]) -> list[tuple[int, int]]:
    """Character offsets (start, end) in the original text of runs of hit words."""
    words, spans, last = list(WORD.finditer(text)), [], None
    for place in places:
        if last is not None and place == last + 1:
            spans[-1] = (spans[-1][0], words[place].end())
        else:
            spans.append((words[place].start(), words[place].end()))
        last = place
    return spans


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            carry: tuple[str, ...] = ("doc_id",), spans: bool = True) -> DataFrame:
    """Return the ``carry`` columns of ``docs`` with what each text shares with the benchmark.

    Adds n_words, n_hit (words inside any occurrence of a window), item_ids
    (sorted as strings) and hit_spans, the character offsets of hit passages in
    the original text (null unless ``spans``). An item of fewer than ``window``
    words is one window; items without words never match. Null texts have no
    words. Items with equal ids count as one, and windows of an item without id
    hit under the id ``None``. Other columns are ignored.
    """
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = int(chars // AUTOMATON_CHARS) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    context = docs.sparkSession.sparkContext
    item_parts = [context.broadcast([tuple(r) for r in benchmark.where(part == i).select("item_id", "text").collect()])
                  for i in range(parts)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = [build_automaton(items.value, window) for items in item_parts]
        for batch in batches:
            rows = []
            for text in batch["_text"]:
                plain = normalize(text)
                found = [scan(plain, automaton) for automaton in automata]
                places = np.unique(np.concatenate([p for p, _ in found])).tolist()
                rows.append((max(0, plain.count(" ") - 1), len(places), sorted(set().union(*(ids for _, ids in found))),
                             character_spans(text, places) if spans and places else None))
            out = batch.drop(columns="_text")
            out[["n_words", "n_hit", "item_ids", "hit_spans"]] = pd.DataFrame(
                rows, columns=["n_words", "n_hit", "item_ids", "hit_spans"], index=out.index)
            yield out

    given = in_small_batches(docs).select(*carry, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    return given.mapInPandas(
        search, f"{fields}, n_words long, n_hit long, item_ids array<string>, hit_spans array<array<int>>")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = find_benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"),
                                    spans=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
