"""Published tables: replaced together, found by name, and old ones removed."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gridcast.sources.published import PublishedTables


def numbers(spark, n: int):
    return spark.range(n).withColumn("run", F.lit(n))


def test_a_reader_sees_tables_of_one_moment(spark, scratch):
    store = PublishedTables(spark, scratch)
    store.replace({"a": numbers(spark, 3), "b": numbers(spark, 3)}, "2024-01-03")
    opened = store.current()
    store.replace({"a": numbers(spark, 4), "b": numbers(spark, 4)}, "2024-01-04")
    assert [opened.read(name).count() for name in "ab"] == [3, 3]
    assert [PublishedTables(spark, scratch).read(name).count() for name in "ab"] == [4, 4]
    after = store.replace({"a": numbers(spark, 5)}, "2024-01-05")
    assert {name: (e.run_date, e.replacements) for name, e in after.entries.items()} == {"a": ("2024-01-05", 3), "b": ("2024-01-04", 2)}


def test_a_table_can_be_replaced_from_its_own_rows(spark, scratch):
    store = PublishedTables(spark, scratch)
    for day in range(1, 5):
        rows = store.read("a").unionByName(numbers(spark, 1)) if day > 1 else numbers(spark, 1)
        store.replace({"a": rows}, f"2024-01-0{day}")
    assert store.read("a").count() == 4


def test_unread_versions_go(spark, scratch):
    store = PublishedTables(spark, scratch, kept_sets=2)
    for n in range(6):
        PublishedTables(spark, scratch, kept_sets=2).replace({"a": numbers(spark, n)}, f"day{n}")
    assert sorted(folder.split("-")[0] for folder in os.listdir(f"{scratch}/tables/a")) == ["day3", "day4", "day5"][-len(os.listdir(f"{scratch}/tables/a")) :]
    assert len(os.listdir(f"{scratch}/tables/a")) <= 3 and store.read("a").count() == 5


def test_a_failed_write_changes_nothing(spark, scratch):
    store = PublishedTables(spark, scratch)
    store.replace({"a": numbers(spark, 1), "b": numbers(spark, 1)}, "day1")
    broken = spark.range(1).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.replace({"a": numbers(spark, 2), "b": broken}, "day2")
    assert {e.run_date for e in store.current().entries.values()} == {"day1"}


def test_writers_at_the_same_time_lose_nothing(spark, scratch):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: PublishedTables(spark, scratch).replace({f"t{n % 3}": numbers(spark, n)}, f"day{n}"), range(9)))
    current = PublishedTables(spark, scratch).current()
    assert current.number == 9 and {name: e.replacements for name, e in current.entries.items()} == {"t0": 3, "t1": 3, "t2": 3}


def test_a_table_that_was_never_written(spark, scratch):
    with pytest.raises(KeyError):
        PublishedTables(spark, scratch).read("a")
