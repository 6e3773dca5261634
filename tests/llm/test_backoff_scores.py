import math
import random
from collections import Counter

import pytest

from moistura.llm import backoff_scores
from moistura.llm.backoff_scores import score_documents


def expected(rows):
    texts = {i: (t or "").lower().split() for i, t in rows}
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    total, out = sum(words.values()), {}
    for i, t in texts.items():
        own = Counter(zip(t, t[1:]))
        score = math.log(words[t[0]] / total) if t else None
        for a, b in zip(t, t[1:]):
            others = pairs[a, b] - own[a, b]
            score += math.log(others / words[a]) if others else math.log(0.4 * words[b] / total)
        out[i] = score / len(t) if t else None
    return out


@pytest.mark.parametrize("frequent", [512, 5])
def test_scores_match_a_direct_computation(documents, monkeypatch, frequent):
    monkeypatch.setattr(backoff_scores, "FREQUENT", frequent)
    rnd = random.Random(4)
    # Word i occurs i times more often than chance, so no two words tie and all are in the vocabulary.
    rows = [(i, " ".join(rnd.choices("abcdefghijkl", weights=range(1, 13), k=rnd.randrange(1, 40)))) for i in range(60)]
    rows += [(100, None), (101, " "), (102, "A b A b A b")]
    got = {r.doc_id: r.score for r in score_documents(documents(rows)).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i]) for i in want)


@pytest.mark.parametrize("listed", [1 << 16, 20, 0])
def test_every_word_counts_as_itself(documents, monkeypatch, listed):
    monkeypatch.setattr(backoff_scores, "LISTED", listed, raising=False)
    monkeypatch.setattr(backoff_scores, "FREQUENT", min(listed, 8))
    rnd = random.Random(5)
    rows = [(i, " ".join(f"w{int(rnd.paretovariate(0.6))}" for _ in range(rnd.randrange(1, 40)))) for i in range(80)]
    # Made-up gibberish: none of its words occurs anywhere else.
    rows += [(200, rows[7][1]), (201, " ".join(f"zq{i}" for i in range(50))), (202, "only")]
    got = {r.doc_id: r.score for r in score_documents(documents(rows)).collect()}
    want = expected(rows)
    assert got == pytest.approx(want)
    assert got[201] < min(got[i] for i in range(80) if len(rows[i][1].split()) > 10)


def test_empty_table(documents):
    assert score_documents(documents([])).count() == 0


def test_more_words_than_are_listed(documents):
    # Made-up gibberish: more distinct words than the list holds, none of them in another text.
    rows = [(1, " ".join(f"zq{i}" for i in range(70_000))), (2, "a b a b c"), (3, "a b c a")]
    got = {r.doc_id: r.score for r in score_documents(documents(rows)).collect()}
    assert got == pytest.approx(expected(rows))
