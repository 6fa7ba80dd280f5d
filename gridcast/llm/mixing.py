"""Mix a corpus to target shares of its sources, languages and topics by raking.

Iterative proportional fitting scales the token weights of all combinations until every margin has its
target shares. A document is then drawn with a probability in proportion to its combination's factor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import checkpointed

#: Name of all values without a target of their own.
REST = ""
#: Factors of up to so many sources are sent to all tasks; more are joined by shuffling.
SENT_SOURCES = 500_000


@dataclass(frozen=True)
class Sources:
    """A margin with any number of values: present shares raised to ``power``, and none above ``cap``.

    With too few values for the cap, all get equal shares. Null is a value.
    """

    column: Column
    power: float = 0.5
    cap: float = 0.2


def rake(weights: np.ndarray, targets: list[np.ndarray], passes: int = 500, tolerance: float = 1e-9, most: float = 4.0) -> np.ndarray:
    """Factors for the cells of ``weights`` (one axis per margin) that give each margin its target shares.

    Values without any weight are left out, and the others share what they leave. No factor gets above
    ``most``, so a target far above what there is of a rare value isn't met, but doesn't shrink the mix.
    """
    factors, total = np.ones_like(weights, float), weights.sum()
    if not total:
        return factors
    for _ in range(passes):
        change = 0.0
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(weights.ndim) if i != axis)
            present = (weights * factors).sum(axis=others)
            wanted = np.where(present > 0, target, 0)
            wanted = wanted * total / wanted.sum() if wanted.sum() else present
            scale = np.divide(wanted, present, out=np.ones_like(present), where=present > 0)
            factors = np.clip(factors * np.expand_dims(scale, others), 1e-6, most)
            change = max(change, float(np.abs(scale[present > 0] - 1).max()))
        if change < tolerance:
            break
    return factors


def with_probabilities(docs: DataFrame, margins: dict[str, Column], targets: dict[str, dict[str, float] | float], weight: Column, most: float = 4.0, counted: DataFrame | None = None, sources: Sources | None = None) -> DataFrame:
    """Add ``probability``, with which a document must be drawn for the targets to hold, from 0 to 1.

    ``margins`` names the columns to balance, and ``targets`` says how: shares by value, where
    all values without a share of their own (null too) are one group, ``REST``, with what is left over; or
    for a column with few values, a power to which their present shares are raised. So the table of
    combinations is bounded by the targets, whatever the data holds. ``sources`` is one more margin, with
    any number of values, whose sums stay in Spark. Documents of no weight count in
    no margin and keep the factor of their combination. The highest factor, ``most`` or less, has
    probability 1, so at least 1 / ``most`` of all weight is drawn. ``counted`` may hold the margins and
    weights of the same documents where they are cheaper to read.
    """
    names = list(margins)
    listed = {n: None if isinstance(targets[n], (int, float)) else sorted(set(targets[n]) - {REST}) for n in names}
    values = [F.coalesce(v.cast("string"), F.lit(REST)) for v in margins.values()]
    groups = [(v if listed[n] is None else F.when(v.isin(listed[n]), v).otherwise(REST)).alias(f"_{i}") for i, (n, v) in enumerate(zip(names, values))]
    source = F.lit(None).cast("string") if sources is None else sources.column.cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *groups, source.alias("source"))
    keys = [f"_{i}" for i in range(len(names))]
    sizes = (docs if counted is None else counted).select(*groups, source.alias("source"), weight.alias("weight"))
    if sources is not None:
        sizes = checkpointed(sizes.groupBy("source", *keys).agg(F.sum("weight").alias("weight")))
    cells = sizes.groupBy(*keys).agg(F.sum("weight").alias("weight")).collect()
    axes = [sorted({cell[k] for cell in cells}) for k in keys]
    table = np.zeros([len(axis) for axis in axes])
    for cell in cells:
        table[tuple(axis.index(cell[k]) for axis, k in zip(axes, keys))] = cell["weight"] or 0
    wanted = []
    for i, (name, axis) in enumerate(zip(names, axes)):
        if listed[name] is None:
            wanted.append(table.sum(axis=tuple(j for j in range(len(axes)) if j != i)) ** targets[name])
        else:
            rest = max(0.0, 1 - sum(share for value, share in targets[name].items() if value != REST))
            wanted.append(np.array([targets[name].get(value, rest) for value in axis]))
    if sources is not None and table.sum() > 0:
        return _with_sources(rows, sizes, keys, axes, table, wanted, sources, most)
    factors = rake(table, wanted, most=most) if cells else table
    highest = max((factors[at] for at in np.ndindex(factors.shape) if table[at] > 0), default=1.0) if cells else 1.0
    chances = [(*(str(v) for v in combination), float(min(1, factors[at] / highest))) for at, combination in zip(np.ndindex(factors.shape), product(*axes))]
    found = docs.sparkSession.createDataFrame(chances, ", ".join(f"{k} string" for k in keys) + ", probability double")
    return rows.join(F.broadcast(found), keys, "left").select("doc", F.coalesce("probability", F.lit(0.0)).alias("probability"))


def _with_sources(rows: DataFrame, sizes: DataFrame, keys: list[str], axes: list[list[str]], table: np.ndarray, wanted: list[np.ndarray], sources: Sources, most: float, passes: int = 40) -> DataFrame:
    """Rake with a factor for each source, found in tasks, and one for each combination of the other margins."""
    spark, schema = rows.sparkSession, ", ".join(f"{k} string" for k in keys)
    places = spark.createDataFrame([(*map(str, c), i) for i, c in enumerate(product(*axes))], f"{schema}, place int")
    own = sizes.where("weight > 0").join(F.broadcast(places), keys).groupBy("source")
    own = own.agg(F.sum("weight").cast("double").alias("size"), F.collect_list("place").alias("places"), F.collect_list(F.col("weight").cast("double")).alias("weights"))
    target, n = _source_target(own, float(table.sum()), sources)
    own = checkpointed(own.select("source", "places", "weights", target.alias("target")))
    factors, before = np.ones(table.size), None
    for _ in range(passes):
        sums = own.mapInArrow(_source_factors(factors, most, False), "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
        present = np.zeros(table.size)
        for row in sums:
            present[row["place"]] = row["total"]
        if before is not None and np.abs(present - before).max() < 1e-4 * table.sum():
            break
        before = present
        factors = np.clip(factors * rake(present.reshape(table.shape), wanted, most=1e6).ravel(), 1e-6, 1e6)
    found = checkpointed(own.mapInArrow(_source_factors(factors, most, True), "source string, factor double, highest double"))
    highest = found.agg(F.max("highest")).first()[0]
    of_places = spark.createDataFrame([(*map(str, c), float(f)) for c, f in zip(product(*axes), factors)], f"{schema}, place_factor double")
    found = found.select(F.col("source").alias("_source"), "factor")
    rows = rows.join(F.broadcast(of_places), keys, "left").join(F.broadcast(found) if n <= SENT_SOURCES else found, F.col("source").eqNullSafe(F.col("_source")), "left")
    factor = F.coalesce(F.col("factor"), F.lit(1.0)) * F.coalesce(F.col("place_factor"), F.lit(1.0))
    return rows.select("doc", F.least(F.lit(1.0), F.least(F.lit(float(most)), factor) / highest).alias("probability"))


def _source_target(own: DataFrame, total: float, sources: Sources) -> tuple[Column, int]:
    """The weight that each source should have, by its ``size``, and the number of sources."""
    raised = F.pow(F.col("size") / total, F.lit(sources.power))
    left, n = own.agg(F.sum(raised), F.count("*")).first()
    if n * sources.cap <= 1:
        return F.lit(total / n), n
    share = 1.0
    for row in own.select(raised.alias("raised")).orderBy(F.desc("raised")).limit(math.ceil(1 / sources.cap)).collect():
        if share * row["raised"] <= sources.cap * left:
            break
        share, left = share - sources.cap, left - row["raised"]
    return F.least(F.lit(sources.cap), raised * (share / left)) * total, n


def _source_factors(factors: np.ndarray, most: float, final: bool):
    """Give each source its target, with no product of factors above ``most``: the sums by place, or the factors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(factors))
        for batch in batches:
            weights, target = np.zeros((len(batch), len(factors))), batch.column("target").to_numpy()
            for row, places, values in zip(weights, batch.column("places").to_pylist(), batch.column("weights").to_pylist()):
                row[places] = values
            scale = np.ones(len(batch))
            for _ in range(50):
                mixed = np.minimum(scale[:, None] * factors, most)
                scale = np.clip(scale * target / (weights * mixed).sum(axis=1), 1e-9, 1e9)
            mixed = np.minimum(scale[:, None] * factors, most)
            total += (weights * mixed).sum(axis=0)
            if final:
                highest = np.where(weights > 0, mixed, 0).max(axis=1, initial=0)
                yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(scale), pa.array(highest)], ["source", "factor", "highest"])
        if not final:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["place", "total"])

    return run


def is_drawn(probability: Column, *identity: Column, seed: int = 17) -> Column:
    """Draw by a hash of what identifies a document, so that the same ones are drawn again."""
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) < probability * float(1 << 40)
