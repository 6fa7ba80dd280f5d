"""URL rules against a plain loop over all rules, and cascades against plain sets, on made-up URLs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridcast.llm.filter_cascade import build_cascade
from gridcast.llm.url_filter import judge_urls

RULES = "host string, path string, block boolean"


def plain(url: str | None, rules: list[tuple]) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), h + p, block) for h, p, block in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, _, rule, block = max(fitting, default=(0, 0, None, False))
    return host, path, rule, block


def test_rules_match_a_plain_loop(spark):
    rng = random.Random(5)
    names = ["a", "b", "ab", "é", "net", ""]
    host = lambda n: ".".join(rng.choice(names) for _ in range(rng.randrange(1, n)))
    path = lambda: "".join(rng.choice("/xy") for _ in range(rng.randrange(6)))
    rules = [(host(4) or "a", path(), rng.random() < 0.5) for _ in range(60)]
    rules = list({h + p: (h, p, block) for h, p, block in rules}.values())
    urls = [f"http{rng.choice(['', 's'])}://{host(6).upper()}{path()}{rng.choice(['', '?q=/x', '#/y', '?a://b'])}" for _ in range(800)]
    urls += [None, "", "no host/x", "://", "x://a", "x\ny://A.b/x\ny", "http://" + "a." * 20000 + "b/x", *urls[:20]]
    rows = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.row.page_id: (r.host, r.path, r.rule, r.blocked) for r in judge_urls(rows, spark.createDataFrame(rules, RULES)).collect()}
    assert found == {i: plain(url, rules) for i, url in enumerate(urls)}
    assert sum(rule is not None for _, _, rule, _ in found.values()) > 100


def test_odd_rules(spark):
    rows = spark.createDataFrame([(1, "http://a.b/x"), (2, "http://c/")], "page_id long, url string")
    rules = spark.createDataFrame([("B", "/", False), ("b", "/", True), (None, "/", True), ("c", None, True), ("c", "/", None)], RULES)
    assert {(r.row.page_id, r.rule, r.blocked) for r in judge_urls(rows, rules).collect()} == {(1, "b/", True), (2, None, False)}
    assert {(r.rule, r.blocked) for r in judge_urls(rows, rules.limit(0)).collect()} == {(None, False)}
    assert judge_urls(rows.limit(0), rules).count() == 0


def test_cascade_is_exact_for_all_keys(spark):
    for members, size in [(3, 5000), (2500, 5000), (5000, 5000), (0, 100), (1, 1)]:
        keys = spark.range(size).select(F.col("id").cast("string").alias("key"), (F.col("id") < members).alias("member"))
        cascade = build_cascade(keys)
        assert keys.where(cascade.contains(F.col("key")) != F.col("member")).isEmpty()
        assert len(cascade.filters) < 8
    assert spark.range(1).select(cascade.contains(F.lit(None).cast("string"))).first()[0] is False


def test_pages_are_judged_without_python_or_joins(spark):
    rows = spark.createDataFrame([(1, "http://a.b/x")], "page_id long, url string")
    plan = judge_urls(rows, spark.createDataFrame([("b", "/", True)], RULES))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Join", "Python", "Arrow"))
