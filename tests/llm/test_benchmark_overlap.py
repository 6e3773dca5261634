import re

from moistura.llm import benchmark_overlap
from moistura.llm.benchmark_overlap import find_benchmark_passages

ITEM = "Which of these twelve words, taken in order, is the LAST one here?"
DOCUMENTS = [(1, None), (2, ""), (3, "He asked: which of these twelve words -- taken in order is the last one?! Then he left."),
             (4, "which of these twelve words taken in order is"), (5, "Short item\nshort ITEM shorter item"), (6, "été " + ITEM.upper())]
ITEMS = [(10, ITEM), (9, "short item"), (9, "short item"), (7, None), (8, "...")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, found = words(text), set(), set()
    for item_id, item in ITEMS:
        w = words(item)
        for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_hits_match_a_direct_search(spark, documents, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for chars in (1_000_000, 60):  # one automaton, then several
        monkeypatch.setattr(benchmark_overlap, "AUTOMATON_CHARS", chars)
        got = {r.doc_id: r for r in find_benchmark_passages(documents(DOCUMENTS), items).collect()}
        assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in got.items()} == {i: expected(t) for i, t in DOCUMENTS}
        (start, end), = got[3].hit_spans
        assert DOCUMENTS[2][1][start:end] == "which of these twelve words -- taken in order is the last one"


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(documents([(1, "a b")]), none).collect()] == [0]
    assert find_benchmark_passages(documents([]), none).count() == 0
