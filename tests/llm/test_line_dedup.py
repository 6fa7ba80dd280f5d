"""Shared passages: planted ones go from all documents but the first, all else stays."""

from __future__ import annotations

import random

from gridcast.llm.line_dedup import drop_shared_passages


def lines(rng, n, words=12):
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(4, words))) for _ in range(n)]


def test_planted_passages_stay_once(spark):
    rng = random.Random(4)
    one_line, many_lines, short = [" ".join(f"p{i}" for i in range(57))], lines(rng, 9), ["just a short notice", ""]
    own = {i: lines(rng, 12) for i in range(60)}
    made, expected = [], []
    for i, text in own.items():
        planted = one_line * (i % 3 == 0) + (["only here " + str(i)] + many_lines) * (i % 4 == 0)
        kept = one_line * (i == 0) + (["only here " + str(i)] + many_lines * (i == 0)) * (i % 4 == 0)
        made.append((i, "\n".join([*short, *text[:5], *planted, *text[5:]])))
        expected.append((i, "\n".join([*short, *text[:5], *kept, *text[5:]])))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in made], "doc_id long, text string, key string, pos int").repartition(5)
    found = drop_shared_passages(docs)
    assert found.schema == docs.schema
    assert sorted((r.doc_id, r.text) for r in found.collect()) == expected
    assert all((r.key, r.pos) == ("x", 7) for r in found.collect())
    assert "Python" not in found._jdf.queryExecution().toString()


def test_passages_between_shared_lines(spark):
    rng, rows, expected = random.Random(6), [], []
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(8))
    for i in range(0, 300, 3):
        passage, copy, own = [line() for _ in range(7)], [line() for _ in range(4)], [line() for _ in range(4)]
        whole = [*copy[:2], *passage, *copy[2:]]
        rows += [(i, whole), (i + 1, whole), (i + 2, [*own[:2], *passage, *own[2:]])]
        expected += [(i, whole), (i + 1, []), (i + 2, own)]
    text = lambda made: [(i, "\n".join(t)) for i, t in made]
    found = drop_shared_passages(spark.createDataFrame(text(rows), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == text(expected)


def test_lines_from_different_documents_are_no_passage(spark):
    parts = [" ".join(f"part{i}w{j}" for j in range(10)) for i in range(4)]
    rows = [(i, f"before {i}\n{part}\nafter {i}") for i, part in enumerate(parts)] + [(10, "\n".join(parts)), (11, "\n".join(parts))]
    found = drop_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [*rows[:-1], (11, "")]


def test_odd_rows(spark):
    passage = "\n".join(lines(random.Random(1), 12))
    rows = [(1, None), (1, None), (2, ""), (3, passage), (3, passage), (4, passage), (None, passage), (None, passage), (5, "own line\n" + passage), (6, passage + "\n" + passage), (7, "\n\n\n"), (8, "word " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.text) for r in drop_shared_passages(docs).collect()), key=str)
    gone = {4: "", None: "", 5: "own line", 6: ""}
    assert found == sorted(((i, gone.get(i, t)) for i, t in rows), key=str)
    assert drop_shared_passages(docs.limit(0)).collect() == []
