import hashlib
import random

from pyspark.sql import functions as F

from moistura.llm import dataset_manifest
from moistura.llm.dataset_manifest import build_manifest, fold, row_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def expected_root(rows):
    trees = {}
    for lang, doc_id, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(lang, []).append(leaf)
    subroots = {lang: top(leaves) for lang, leaves in trees.items()}
    return subroots, top([subroots[lang] for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode()))])


def made_up_rows():
    rnd = random.Random(3)
    sizes = {None: 1, "": 2, "de": 9, "en": 700, "é": 8, "fr": 65, **{f"x{i}": 1 for i in range(9)}}
    ids = iter(rnd.sample(range(10_000), sum(sizes.values())))
    rows = [(lang, next(ids)) for lang, n in sizes.items() for _ in range(n)]
    rows += [("en", None), ("en", None), rows[-20], rows[-20]]  # missing and repeated ids
    return [(lang, i, digest(str(i), str(lang))) for lang, i in rows]


def test_roots_and_proofs_match_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(dataset_manifest, "NODES_TOGETHER", 64)
    rows = made_up_rows()
    given = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, doc_id long, leaf string, root string").repartition(7)
    found = build_manifest(given).withColumn("folded", fold(F.col("leaf"), F.col("steps"))) \
        .withColumn("changed", fold(F.sha2("leaf", 256), F.col("steps"))).collect()
    subroots, root = expected_root(rows)
    assert len(found) == len(rows)
    assert {r.root for r in found} == {root} == {r.folded for r in found}
    assert all(r.subroot == subroots[r.lang] and r.changed != root for r in found)


def test_single_leaf_and_empty_table(spark):
    one = spark.createDataFrame([("en", 1, "ab")], "lang string, doc_id long, leaf string")
    row = build_manifest(one).first()
    assert (row.subroot, row.root, row.steps) == ("ab", "ab", [])
    assert build_manifest(one.where("doc_id = 2")).count() == 0


def test_leaf_tells_nulls_from_text_and_columns_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")]
    hashes = spark.createDataFrame(rows, "a string, b string").select(row_hash(F.col("a"), F.col("b"))).collect()
    assert [h[0] for h in hashes] == [digest("2:ab", "1:c"), digest("1:a", "2:bc"), digest("-", "1:-"), digest("1:-", "-"), digest("2:é", "0:")]
