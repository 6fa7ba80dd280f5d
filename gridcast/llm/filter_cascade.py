"""Exact set membership without a join: a cascade of Bloom filters over all keys that can be asked for.

The first filter holds the members. Other keys that it lets through by chance go into a second filter,
members that this one lets through go into a third, and so on until no key is mistaken. A key's answer is
then read off the first filter that doesn't hold it. This is exact for every key that the cascade was
built from, and for no other. Everything is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import checkpointed

#: Cells of 64 bits in one filter at most (32 MB), as every task gets a copy.
MOST_CELLS = 1 << 22


@dataclass(frozen=True)
class Filter:
    """A Bloom filter: one row with an array of ``size`` cells. A key sets ``bits`` bits of one cell."""

    cells: DataFrame
    size: int
    bits: int
    seed: int

    def holds(self, key: Column) -> Column:
        at, bits = _place(key, self.size, self.bits, self.seed)
        return F.get(self.cells.scalar(), at).bitwiseAND(bits) == bits


def _place(key: Column, size: int, bits: int, seed: int) -> tuple[Column, Column]:
    """A key's cell and its bits there. They come from hashes of the whole key, new ones for each filter."""
    spread = F.xxhash64(key, F.lit(seed))
    chosen = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int")) for i in range(bits)]
    return F.pmod(F.hash(key, F.lit(seed)), F.lit(size)), reduce(Column.bitwiseOR, chosen)


@dataclass(frozen=True)
class Cascade:
    """Filters that hold members and other keys in turn."""

    filters: list[Filter]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is a member, for keys that the cascade was built from. Null keys are none."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].holds(key), answer).otherwise(level % 2 == 1)
        return F.when(key.isNull(), False).otherwise(answer)


def build_cascade(keys: DataFrame) -> Cascade:
    """Build from distinct keys: ``key`` (text, not null) and whether it is a ``member``.

    A filter's size follows the number of keys that it holds: 16 bits for each, or 64 where over 1,000 times
    as many others must be told from them. Raises ValueError where a filter would get too large to send to
    all tasks; that takes 4 million members or more. Without members there is no filter.
    """
    filters: list[Filter] = []
    while True:
        held = F.col("member") == (len(filters) % 2 == 0)
        count, others = keys.agg(F.count_if(held), F.count_if(~held)).first()
        if not count:
            return Cascade(filters)
        size, bits = (count, 8) if others > 1000 * count else (1 + count // 4, 4)
        if size > MOST_CELLS:
            raise ValueError(f"{count} keys need a filter of {size >> 17} MB, which is too large to send to all tasks")
        filters.append(_filled(keys.where(held).select("key"), size, bits, seed=len(filters)))
        keys = checkpointed(keys.where(held | filters[-1].holds(F.col("key"))))


def _filled(keys: DataFrame, size: int, bits: int, seed: int) -> Filter:
    cell, chosen = _place(F.col("key"), size, bits, seed)
    empty = keys.sparkSession.range(size).select(F.col("id").cast("int").alias("cell"), F.lit(0).cast("long").alias("bits"))
    cells = keys.select(cell.alias("cell"), chosen.alias("bits")).unionByName(empty).groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    return Filter(checkpointed(cells.agg(F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias("cells"))), size, bits, seed)
