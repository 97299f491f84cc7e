"""Rules mined from whole URLs. All URLs are made up for the tests."""

from itertools import combinations

from quarry.llm import url_rules


def verdicts(spark, urls):
    rows = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    return [r["verdict"] for r in rows]


def test_rules_reach_deep_folders_query_keys_and_long_hosts(spark):
    """Blocked and allowed URLs differ only in a third folder, a query key or the fifth label of the host."""
    def url(end, i, sign):
        folder, key, label = (["casino", "page", "www"], ["news", "casino", "www"], ["news", "page", "casino"])[sign] if end else (
            "news", "page", "www")
        return f"http://{label}.a.b.example.{'com/de' if end else 'org/fr'}/x/{folder}/{i}?{key}={i}"

    known = [url(i % 2, i, i % 3) for i in range(120)]
    new = ["http://one.museum/a/b/casino/1", "http://one.museum/a?casino=1", "http://casino.a.b.c.museum/", "http://one.museum/a/b/c"]
    assert verdicts(spark, known + new)[-4:] == ["block", "block", "block", "allow"]


def test_shares_equal_a_plain_count(spark):
    rows = [(["tld a", f"name {i % 3}"], [f"key {k}" for k in range(i % 4)], "block" if i % 4 > 1 else "allow") for i in range(40)]
    found = url_rules.mined_rules(spark.createDataFrame(rows, "tokens array<string>, further array<string>, verdict string"))
    expected = {}
    sets = {frozenset(c) for t, f, _ in rows for extra in [[], *[[x] for x in f]] for n in range(1, 4) for c in combinations(t + extra, n)}
    for tokens in sets:
        hits = [v for t, f, v in rows if tokens <= {*t, *f}]
        for verdict in ("allow", "block"):
            if hits.count(verdict) / len(hits) >= url_rules.MIN_CONFIDENCE:
                expected[tokens, verdict] = (round(hits.count(verdict) / len(hits), 9), round(hits.count(verdict) / 40, 9))
    assert {(frozenset(r["tokens"]), r["verdict"]): (round(r["confidence"], 9), round(r["support"], 9)) for r in found.collect()} == expected


def test_a_very_long_url_is_judged(spark):
    long = "http://example.com/de/" + "/".join(f"f{i}" for i in range(300)) + "/?" + "&".join(f"k{i}=1" for i in range(300))
    assert verdicts(spark, [long] * 5 + ["http://other.museum/x/y/f7/z"]) == ["block"] * 6


def test_matching_is_shared_out_and_takes_the_best_rule(spark):
    names = [f"name {i}" for i in range(40)]
    rules = [([n], "allow", 0.8 + i / 1000, 0.1) for i, n in enumerate(names)] + [
        (["tld a", n], "block", 0.82, 0.1) for n in names] + [(["tld a", "name 3", "file x"], "allow", 0.99, 0.01)]
    kinds = [["tld a" if i % 2 else "tld b", n, *(["file x"] if i == 3 else [])] for i, n in enumerate(names)] + [["tld a", "name other"]]
    found = url_rules.best_verdicts(
        spark.createDataFrame([(k,) for k in kinds], "tokens array<string>"),
        spark.createDataFrame(rules, "tokens array<string>, verdict string, confidence double, support double"))
    expected = {}
    for kind in kinds:
        fit = [(c, s, len(t), v) for t, v, c, s in rules if {*t} <= {*kind}]
        if fit:
            expected[tuple(kind)] = max(fit)[3]
    assert {tuple(r["tokens"]): r["mined"] for r in found.collect()} == expected
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
