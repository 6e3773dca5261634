from moistura.llm.host_reputation import ADDRESS_RULES, judge_addresses, page_verdicts
from moistura.llm.license_templates import TEMPLATES, TokenAutomaton, find_licenses


def test_rules_and_reputation(spark):
    urls = [None, "no address", "HTTP://A.Example.ORG/es/x?y", "http://example.org/en/12", "http://org", "http://x.com/de/#a",
            "http://notexample.org/es/1", "ftp://Ä.COM/fr/\nz?q", "://h?/de/"]
    pages = [(i, u) for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://bad.site.net/{i}") for i in range(60)] + [(200 + i, f"http://good.place.net/{i}") for i in range(60)]
    pages += [(300, "http://new.site.net/"), (301, "http://new.place.net/")]
    labels = [(100 + i, 0, 0) for i in range(59)] + [(200 + i, 1, 0) for i in range(60)] + [(200, 1, 0), (5000, None, None)]
    got = {r.page_id: r for r in judge_addresses(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "page_id long, quality int, toxic int"), ADDRESS_RULES).collect()}
    assert len(got) == len(pages)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("org", "", None), ("x.com", "/de/", "com/de/"), ("notexample.org", "/es/1", "org/"), ("Ä.com", "/fr/\nz", "com/fr/"), ("h", "", None)]
    assert [got[i].verdict for i in (2, 3, 5, 6, 7)] == ["block", "block", "block", "allow", "allow"]
    assert got[159].verdict == "block" and got[205].verdict == "allow"
    # Hosts without labels lean towards their domain.
    assert got[300].good_share < got[301].good_share


def test_hosts_learn_from_the_labels_of_their_own_texts(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2&ref=x", "#top"]
    # Page i of the bad host shows document 100 + i, whose number is a page id of the good host.
    pages = [(i, f"http://bad.net/en/{100 + i}{ends[i % 5]}", "") for i in range(50)]
    pages += [(100 + i, f"http://good.net/en/{i}{ends[i % 5]}", "") for i in range(50)] + [(500, f"http://good.net/{'9' * 30}", "")]
    labels = [(100 + i, 0, 0) for i in range(50)] + [(i, 1, 0) for i in range(50)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.host, r.verdict) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {("bad.net", "block"), ("good.net", "allow")}


def test_templates_accept_only_their_mandatory_wording():
    notice = TokenAutomaton(TEMPLATES["gpl-notice"])
    full = "this work is licensed under the gnu general public license version 3".split()
    assert notice.match(full, 0) == len(full)
    assert notice.match(full, 3) == len(full) - 3
    assert notice.match("licensed under the gnu lesser general public license".split(), 0) == 0
    owner = TokenAutomaton(TEMPLATES["rights-reserved"])
    assert owner.match("copyright c 2020 some one all rights reserved today".split(), 0) == 8


def test_phrases_and_labels(documents):
    rows = [(1, None), (2, "MIT License, mit-license; CC BY-NC"), (3, "x Licensed under the Apache License, Version 2.0."), (4, "limit license")]
    got = {r.doc_id: ([(s.label, s.first, s.last) for s in r.phrases], {s.label for s in r.matches}) for r in find_licenses(documents(rows)).collect()}
    assert got == {1: ([], set()), 2: ([("mit", 0, 1), ("mit", 2, 3), ("cc-by", 4, 5)], set()),
                   3: ([("apache", 4, 5)], {"apache-2.0"}), 4: ([], set())}
    assert find_licenses(documents([])).count() == 0
