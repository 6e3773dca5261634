import random

import pytest

from moistura.llm.secret_tagger import _plant, find_secrets, fit_tagger, pattern_spans, redacted, tag_texts


def made_up_prose(rnd, n):
    word = lambda: "".join(rnd.choice(["th", "er", "on", "an", "re", "ti", "é"]) for _ in range(rnd.randrange(1, 5)))
    return " ".join(word() + rnd.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rnd = random.Random(1)
    return fit_tagger([made_up_prose(rnd, 300) for _ in range(40)])


def test_tagger_finds_held_out_planted_secrets(model):
    rnd, hit, missed, false = random.Random(2), 0, 0, 0
    for _ in range(40):
        text, spans = _plant(made_up_prose(rnd, 200), rnd)
        found = set(next(iter(tag_texts([text], model))))
        hit, missed, false = hit + len(found & set(spans)), missed + len(set(spans) - found), false + len(found - set(spans))
    assert hit / (hit + missed) > 0.9 and hit / (hit + false) > 0.9


def test_patterns_take_the_leftmost_match_and_then_its_length():
    # Made-up credentials. The first value is too short, and its match uses up the second name.
    assert pattern_spans("secret: token: abcdefgh") == []
    text = "é PassWord=abcdefgh1 AKIAABCDEFGHIJKL AKIASHORT " + "0a" * 16
    assert pattern_spans(text) == [("assign", 2, 20), ("access", 21, 37), ("hex", 48, 80)]
    assert pattern_spans("toKen=abcdefgh1") == []


def test_secrets_are_cut_out_and_odd_rows_pass(documents, model):
    rows = [(1, None), (2, ""), (3, "say password=abcdefgh12 now"), (None, "plain words")]
    got = {r.doc_id: (len(r.spans), r.clean_text) for r in find_secrets(documents(rows), model, redact="***").collect()}
    assert got == {1: (0, None), 2: (0, ""), 3: (1, "say *** now"), None: (0, "plain words")}
    assert redacted("abcdef", [("a", 1, 4), ("b", 2, 5)], "-") == "a-f"
    assert find_secrets(documents([]), model).count() == 0
