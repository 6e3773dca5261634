import random
import re
from collections import Counter

import pytest

from moistura.llm import phrase_collocations
from moistura.llm.phrase_collocations import count_phrases, score_collocations


def expected_counts(rows, least):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang, ()] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return {key: n for key, n in counts.items() if n >= least or (n and not key[1])}


def made_up_texts():
    """Random words with phrases that recur, in two languages and none."""
    rnd = random.Random(11)
    phrases = ["New York City hall", "à la carte", "one two three four five six", "a a a a"]
    rows = []
    for _ in range(400):
        words = [rnd.choice(phrases) if rnd.random() < 0.2 else rnd.choice("abcdefgh") * rnd.randrange(1, 3) for _ in range(rnd.randrange(30))]
        rows.append((rnd.choice(["en", "fr", None]), rnd.choice([" ", "  ", "\t"]).join(words).replace("aa", "aa" + rnd.choice([",", ".", "\n", "!"]))))
    return rows + [("en", None), ("fr", ""), ("en", " .,\n"), ("zz", "word"), ("en", "a " * 50_000)]


@pytest.mark.parametrize("together, leaves", [(2_000_000, 250_000), (500, 40)])
def test_counts_equal_a_direct_count(spark, monkeypatch, together, leaves):
    monkeypatch.setattr(phrase_collocations, "WORDS_TOGETHER", together)
    monkeypatch.setattr(phrase_collocations, "GROUP_LEAVES", leaves)
    monkeypatch.setattr(phrase_collocations, "SLOT_BYTES", 64 * leaves)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "n") for r in rows], "lang string, text string, words string").repartition(3)
    found = {(r.lang, tuple(r.words)): r.n for r in count_phrases(docs, 12).collect()}
    assert found == expected_counts(rows, 12)


def test_scores_ties_and_phrases_inside_longer_ones(spark):
    big = 3_000_000_000
    counts = [("en", [], 4 * big), ("en", ["a"], big), ("en", ["b"], big), ("en", ["c"], 500), ("en", ["a", "b"], big - 1),
              ("en", ["b", "c"], 400), ("en", ["a", "b", "c"], 400), ("en", ["b", "a"], big - 1)]
    found = score_collocations(spark.createDataFrame(counts, "lang string, words array<string>, n long")).collect()
    pair = 1000 * (big - 1) * 4 * big // (big * big)
    # "b c" only occurs inside "a b c"; that one is cut where its score is least.
    triple = min(1000 * 400 * 4 * big // (big * 400), 1000 * 400 * 4 * big // ((big - 1) * 500))
    assert [(r.rank, r.phrase, r.a, r.score) for r in found] == [(1, "a b", big - 1, pair), (2, "b a", big - 1, pair), (3, "a b c", 400, triple)]
    assert (found[2].l, found[2].r) == (big - 1, 500)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert score_collocations(count_phrases(docs)).count() == 0
