"""Type-2 change history: every transition, repeats, rejections, and a brute-force model."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gridcast.operators import snapshot

COLUMNS = ["unique_id", "period", "electricity_value_gwh", "avg_temperature"]
SCHEMA = "unique_id string, period date, electricity_value_gwh double, avg_temperature double"
DAY = datetime.date(2024, 1, 1)
T1, T2, T3 = "2024-11-19 20:40:00", "2024-11-20 20:40:00", "2024-11-21 20:40:00"


def _snap(spark, folder):
    return snapshot.Snapshot(spark, folder, "unique_id", ["period", "electricity_value_gwh"], COLUMNS)


def _source(spark, rows):
    return spark.createDataFrame([(k, DAY, v, w) for k, v, w in rows], SCHEMA)


def _ts(text):
    return datetime.datetime.fromisoformat(text)


def test_each_transition(spark, scratch):
    snap = _snap(spark, scratch)
    run1 = [("unchanged", 1.0, 0.0), ("revised", 1.0, 0.0), ("filled", None, 0.0), ("deleted", 5.0, 0.0),
            ("returns", 6.0, 0.0), ("weather", 7.0, 1.0)]
    run2 = [("unchanged", 1.0, 0.0), ("revised", 2.0, 0.0), ("filled", None, 0.0), ("new", 4.0, 0.0),
            ("weather", 7.0, 2.0)]
    run3 = [("unchanged", 1.0, 0.0), ("revised", 2.0, 0.0), ("filled", 3.0, 0.0), ("new", 4.0, 0.0),
            ("returns", 6.0, 0.0), ("weather", 7.0, 3.0)]
    for ts, rows in [(T1, run1), (T2, run2), (T3, run3)]:
        assert snap.advance(_source(spark, rows), ts)
    got = sorted(
        ((r.unique_id, r.electricity_value_gwh, r.valid_from, r.valid_to, r.avg_temperature)
         for r in snap.versions().collect()),
        key=lambda r: (r[0], r[2]),
    )
    t1, t2, t3 = _ts(T1), _ts(T2), _ts(T3)
    assert got == sorted(
        [
            ("unchanged", 1.0, t1, None, 0.0),
            ("revised", 1.0, t1, t2, 0.0),
            ("revised", 2.0, t2, None, 0.0),
            ("filled", None, t1, t3, 0.0),
            ("filled", 3.0, t3, None, 0.0),
            ("new", 4.0, t2, None, 0.0),
            ("deleted", 5.0, t1, t2, 0.0),
            ("returns", 6.0, t1, t2, 0.0),
            ("returns", 6.0, t3, None, 0.0),
            ("weather", 7.0, t1, None, 1.0),
        ],
        key=lambda r: (r[0], r[2]),
    )
    ids = [r.version_id for r in snap.versions().collect()]
    assert len(ids) == len(set(ids))
    deletes = {(r.unique_id, r.returned) for r in snapshot.hard_deletes(snap.versions()).collect()}
    assert deletes == {("deleted", False), ("returns", True)}
    changes = {(r.unique_id, r.changed_at, r.change) for r in snapshot.change_log(snap.versions()).collect()}
    assert ("revised", t2, "updated") in changes and ("deleted", t2, "deleted") in changes
    as_of = {r.unique_id for r in snapshot.as_of(snap.versions(), "2024-11-20 21:00:00").collect()}
    assert as_of == {"unchanged", "revised", "filled", "new", "weather"}


def test_repeated_run_changes_nothing_and_late_changes_are_rejected(spark, scratch):
    snap = _snap(spark, scratch)
    rows = [("a", 1.0, 0.0), ("b", 2.0, 0.0)]
    assert snap.advance(_source(spark, rows), T1)
    assert snap.advance(_source(spark, rows), T2)
    before = sorted(snap.versions().collect(), key=lambda r: (r.unique_id, r.valid_from))
    assert not snap.advance(_source(spark, rows), T2)
    assert not snap.advance(_source(spark, rows), T1)
    assert sorted(snap.versions().collect(), key=lambda r: (r.unique_id, r.valid_from)) == before
    with pytest.raises(snapshot.SnapshotRejected):
        snap.advance(_source(spark, [("a", 9.0, 0.0)]), T1)


def test_null_or_repeated_keys_are_rejected(spark, scratch):
    snap = _snap(spark, scratch)
    with pytest.raises(snapshot.SnapshotRejected):
        snap.advance(_source(spark, [("a", 1.0, 0.0), ("a", 2.0, 0.0)]), T1)
    with pytest.raises(snapshot.SnapshotRejected):
        snap.advance(_source(spark, [(None, 1.0, 0.0)]), T1)
    assert snap.versions() is None


def _brute_force(runs):
    """Plain-Python type-2 history: list of (key, value, weather, valid_from, valid_to)."""
    versions, open_ = [], {}
    for ts, rows in runs:
        src = {k: (v, w) for k, v, w in rows}
        for k in list(open_):
            idx = open_[k]
            if k not in src or src[k][0] != versions[idx][1]:
                versions[idx] = versions[idx][:4] + (ts,)
                del open_[k]
        for k, (v, w) in src.items():
            if k not in open_:
                versions.append((k, v, w, ts, None))
                open_[k] = len(versions) - 1
    return sorted(versions, key=lambda r: (r[0], r[3]))


def test_matches_a_brute_force_model_on_random_runs(spark, scratch):
    rng = random.Random(7)
    runs = []
    for i in range(5):
        ts = f"2024-11-{19 + i} 20:40:00"
        rows = []
        for k in range(25):
            if rng.random() < 0.75:
                value = rng.choice([None, 1.0, 2.0, 3.0])
                rows.append((f"k{k}", value, rng.choice([None, 0.5, 1.5])))
        runs.append((ts, rows))
    snap = _snap(spark, scratch)
    for ts, rows in runs:
        snap.advance(_source(spark, rows), ts)
    got = sorted(
        (
            (r.unique_id, r.electricity_value_gwh, r.avg_temperature, r.valid_from, r.valid_to)
            for r in snap.versions().collect()
        ),
        key=lambda r: (r[0], r[3]),
    )
    want = [(k, v, w, _ts(a), _ts(b) if b else None) for k, v, w, a, b in _brute_force(runs)]
    assert got == want


def test_one_pass_replay_matches_the_run_by_run_snapshot(spark, scratch):
    rng = random.Random(11)
    runs, parts = [], []
    snap = _snap(spark, scratch)
    for i in range(6):
        ts = f"2024-11-{19 + i} 20:40:00"
        rows = [(f"k{k}", rng.choice([None, 1.0, 2.0]), rng.choice([None, 0.5])) for k in range(30) if rng.random() < 0.7]
        snap.advance(_source(spark, rows), ts)
        runs.append((datetime.date(2024, 11, 19 + i), _ts(ts)))
        parts.append(_source(spark, rows).withColumn("run_date", F.lit(datetime.date(2024, 11, 19 + i))))
    sources = parts[0]
    for p in parts[1:]:
        sources = sources.unionByName(p)
    run_table = spark.createDataFrame(runs, "run_date date, run_ts timestamp_ntz")
    replayed = snapshot.replay(sources, run_table, "unique_id", ["period", "electricity_value_gwh"], COLUMNS)
    stored = snap.versions()
    assert replayed.exceptAll(stored).count() == 0 and stored.exceptAll(replayed).count() == 0
