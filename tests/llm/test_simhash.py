"""SimHash groups against a direct reading of the definition and all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from gridcast.llm import simhash
from gridcast.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "À la carte À la Carte", "x\x1cy z\x0bw q r s", "ab " * 70000, "Ünï cødé 漢字 words here"]
    for text in texts:
        made = simhash.fingerprint(None if text is None else text.encode())
        assert made % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        rows.append((len(rows) * 3, " ".join(base)))
        for _ in range(rng.randrange(4)):
            near = base[:]
            near[rng.randrange(len(near))] = "changed"
            rows.append((len(rows) * 3, " ".join(near)))
    rows += [(7, None), (8, ""), (None, "only here"), (10, "twice"), (10, "twice")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, id int")
    found = {(r["id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    prints = {plain_fingerprint(t) for _, t in rows}
    roots = roots_of(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])
    least = {}
    for i, t in rows:
        if i is not None:
            root = roots[plain_fingerprint(t)]
            least[root] = min(i, least.get(root, i))
    assert found == {(i, simhash._signed(p := plain_fingerprint(t))): least.get(roots[p]) for i, t in rows}
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("limit", [1024, 4])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, max_bits, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    rng = np.random.default_rng(max_bits)
    values = set()
    for _ in range(12):
        seed = int(rng.integers(0, 1 << 63)) * 2
        for _ in range(12):
            values.add(seed)
            seed ^= sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 5))})
    table = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long").repartition(3)
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.link_fingerprints(table, max_bits).collect()]
    close = [(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= max_bits]
    assert roots_of(values, links) == roots_of(values, close)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(500, 499), (7, 7), (200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == roots_of(nodes, [(a, b) for a, b in links if a != b])
