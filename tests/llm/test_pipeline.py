"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(12)) for _ in range(n))
    junk = lambda: " ".join(f"W{rng.randrange(3000)}!!" for _ in range(200))
    item, passage = " ".join(f"item{i}" for i in range(40)), " ".join(f"shared{i}" for i in range(60))
    texts = {i: text(12) for i in range(300)}
    texts |= {i: junk() for i in range(300, 380)}
    texts |= {i: texts[i - 400] for i in range(400, 420)}
    texts |= {i: texts[i] + "\n" + item for i in range(20, 30)}
    texts |= {i: texts[i] + "\n" + passage for i in range(40, 60)}
    texts |= {500: None, 501: ""}
    rows = [(i, t, rng.choice(["en", "de"]), rng.choice(["src0", "src1"]), len(t or "")) for i, t in texts.items()]
    rows += [rows[100], (None, text(9), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 300 <= i < 380), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).toArrow())
        seen[name] = {r.doc_id: r for r in kept.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
    good, cut, single, clean, mixed = seen.values()
    assert not good.keys() & set(range(300, 380)) and set(range(300)) <= good.keys()
    assert cut.keys() == good.keys() and cut[40].text == texts[40] and cut[41].text == texts[41].removesuffix("\n" + passage)
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)
    assert set(range(300)) <= single.keys() and len(single.keys() & {*range(400, 420), 500, 501}) <= 1
    assert kept.count() == len(mixed)
    assert clean.keys() == single.keys() - {20}  # the later copies of the item went with the shared passages
    assert 20 < len(mixed) < len(clean) and mixed.keys() <= clean.keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(mixed)
