import random
import re

import numpy as np
import pytest

from moistura.llm import signature_dedup
from moistura.llm.signature_dedup import CHUNK, MOST_DIFFERENT, POSITIONS, drop_near_copies, index_entries


def expected(rows):
    sets = {}
    for i, text in rows:
        w = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_up_families(seed, families, copies):
    """Families of near copies with a few words changed, around the required similarity."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefghij") + str(rnd.randrange(300))
    rows = []
    for _ in range(families):
        text = [word() for _ in range(rnd.randrange(2, 120))]
        for _ in range(rnd.randrange(1, copies)):
            rows.append((len(rows) * 3 + 1, rnd.choice([" ", "\n", " \t"]).join(word() if rnd.random() < 0.015 else w for w in text)))
    return rows


ODD = [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "one"), (9004, "ONE"), (9005, "One\x0btwo"), (9006, "Été one two"),
       (9007, "été one two"), (9008, "a b c d"), (9009, "long text " * 40_000)]


@pytest.mark.parametrize("signatures, shingles", [(20_000, 1_000_000), (3, 300)])
def test_same_groups_as_all_pairs(documents, monkeypatch, signatures, shingles):
    monkeypatch.setattr(signature_dedup, "BLOCK_SIGNATURES", signatures)
    monkeypatch.setattr(signature_dedup, "BLOCK_SHINGLES", shingles)
    rows = made_up_families(8, 25, 14) + ODD
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in drop_near_copies(documents(rows)).collect()}
    assert got == expected(rows)
    assert sum(not kept for *_, kept in got.values()) > 40


def test_empty_table_null_ids_and_repeated_rows(documents):
    assert drop_near_copies(documents([])).count() == 0
    text = "a b c d e f"
    got = drop_near_copies(documents([(5, text), (5, text), (2, text), (None, text), (None, None), (5, "x y z")])).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in got) == [
        (-1, 0, -1), (-1, 4, -1), (2, 4, 2), (5, 1, 5), (5, 4, 2), (5, 4, 2)]


def test_signatures_within_the_threshold_always_share_an_entry():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        pair = np.repeat(rnd.integers(0, 1 << 16, (1, POSITIONS), dtype=np.uint16), 2, axis=0)
        # The hardest case: two differences in every chunk but one, which has a single one.
        spots = np.concatenate([c * CHUNK + rnd.choice(CHUNK, 2, replace=False) for c in range(POSITIONS // CHUNK)])[:MOST_DIFFERENT]
        pair[1, spots] ^= 1
        entries = index_entries(pair)
        assert np.intersect1d(entries[0], entries[1]).size
