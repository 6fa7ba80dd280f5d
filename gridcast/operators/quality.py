"""Data-quality checks: NULL keys, repeated keys, and the per-run gate of the daily refresh.

Checks are aggregations (partial on every executor, merged after a shuffle of one row per key), so
only their small results reach the Spark driver: failure counts, never rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A data-quality check failed; the steps after it must not run."""

    def __init__(self, check: str, failures: int):
        super().__init__(f"check '{check}' failed with {failures} offending rows")
        self.check = check
        self.failures = failures


@dataclass(frozen=True)
class CheckResult:
    name: str
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise CheckFailed(self.name, self.failures)


def not_null_failures(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Rows with a NULL ``column``, counted (per ``by`` groups when given)."""
    agg = F.count_if(F.col(column).isNull()).alias("failures")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def key_text(columns: list[str]) -> Column:
    """Key columns as text joined by '|': dates as YYYY-MM-DD, NULL as the empty string."""
    parts = []
    for c in columns:
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def duplicate_keys(df: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """Key values that occur more than once (NULL keys group together), with their row count."""
    by = by or []
    counted = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > 1)


def duplicate_key_count(df: DataFrame, keys: list[str]) -> int:
    return duplicate_keys(df, keys).count()


def check_unique(df: DataFrame, keys: list[str], name: str) -> CheckResult:
    return CheckResult(name, duplicate_key_count(df, keys))


def check_key(df: DataFrame, key: str, name: str) -> CheckResult:
    """A key column must be neither NULL nor repeated."""
    row = df.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
    ).first()
    return CheckResult(name, int(row["nulls"]) + int(row["repeats"]))
