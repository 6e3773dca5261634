"""Measure every document once, then judge it under any number of policies.

All rules are evaluated in one pass over the text. The ledger keeps each
document's measurements and one integer whose bits say which rules it fails.
Policies are versioned sets of rules: applying one, comparing two, or asking
what a policy would keep without one of its rules only looks at those bits and
never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.tables import read_corpus

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Failure conditions over the measurements. A rule's place is its bit: append new ones, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_wording": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbol_noise": "100 * n_symbols > 60 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: Rules in force, by version of the policy.
POLICIES = {
    1: ["few_words", "repeated_wording"],
    2: ["few_words", "repeated_wording", "repeated_lines", "symbol_noise", "word_length"],
}
CURRENT_POLICY = 2


def rule_bits(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found more than once."""
    n = F.size(words) - width + 1

    def window_hashes(hashes: Column) -> Column:
        return reduce(lambda found, k: F.zip_with(found, F.slice(hashes, k + 1, n), lambda a, b: F.xxhash64(a, b)),
                      range(1, width), F.slice(hashes, 1, n))

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; each such pair names both starting words.
        pairs = F.zip_with(F.slice(windows, 1, n - 1), F.slice(windows, 2, n - 1),
                           lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(*[i + k for k in range(width)])))))

    def count(windows: Column) -> Column:
        placed = F.arrays_zip(windows.alias("hash"), F.sequence(F.lit(1), n).alias("at"))
        return F.when(F.size(F.array_distinct(windows)) == n, 0).otherwise(_bind(F.sort_array(placed), covered))

    return F.when(n < 1, 0).otherwise(
        _bind(_bind(F.transform(words, lambda word: F.xxhash64(word)), window_hashes), count)).cast("long")


def quality_ledger(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns of ``docs`` with each text's measurements and ``failed_rules``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines that hold a word and equal an earlier line. A null text has no words
    and no lines, like an empty one. One row per row of ``docs``; its other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*carry, F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        F.array_remove(F.split(text, WORD_BREAK), "").alias("_words"), lines.alias("_lines"))
    measured = split.select(
        *carry, F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(F.col("_words")).alias("n_repeat_words"))
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_rules", failed)


def passes(policy: int = CURRENT_POLICY) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Returns (rule, failing, rejected_alone) from one aggregation over the bits.
    """
    bits = F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy])))
    counts = ledger.agg(*[
        F.struct(F.lit(rule).alias("rule"), F.count_if(bits.bitwiseAND(F.lit(rule_bits([rule]))) != 0).alias("failing"),
                 F.count_if(bits == rule_bits([rule])).alias("rejected_alone")).alias(rule)
        for rule in POLICIES[policy]])
    return counts.select(F.inline(F.array(*POLICIES[policy])))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    return quality_ledger(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), passes().alias("kept"), "failed_rules")
