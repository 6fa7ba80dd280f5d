"""Exact nearest vectors by inner product: tiles of a matrix product, and a tree that merges their best.

Queries and vectors are dealt into blocks of bounded size. Each pair of blocks is one task's matrix
product, which keeps the best ``k`` of the block for each query. These short lists are merged a few at a
time, so no task ever holds all lists of a query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components (numbers) in a block of vectors and in a block of queries, about.
VECTOR_BLOCK = 1 << 19
QUERY_BLOCK = 1 << 21
#: Queries whose products are held at once.
TILE_QUERIES = 256
#: Lists merged at once.
FAN_IN = 16

_LONG = 1 << 63


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, its own id left out.

    Components x become floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go by the smaller id, and a query has fewer rows if there are fewer vectors.
    Rows without an id, null vectors and vectors with a null or non-finite component take no part;
    vectors are compared with those of their own length. A repeated query row has the same ranks once;
    each row of a repeated vector has a rank.
    """
    queries, vectors = (_usable(rows, id_col, vector_col) for rows in (queries, vectors))
    columns, rows = (max(1, math.ceil((part.agg(F.sum(F.size("vector"))).first()[0] or 0) / block)) for part, block in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))
    row_of, column_of = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (rows, columns))
    left = queries.dropDuplicates(["id"]).select(row_of.alias("row"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"), "id", "vector")
    right = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"), column_of.alias("column"), "id", "vector")
    best = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(_product(k, scale), "query_id long, column int, best array<struct<worse: long, vec_id: long>>")
    while columns > 1:
        columns = math.ceil(columns / FAN_IN)
        part = F.floor(F.col("column") / FAN_IN).cast("int").alias("column")
        best = best.groupBy("query_id", part).agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("rank", "found"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-1 - F.col("found.worse")).alias("score"))


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def _matrices(rows: pa.Table, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids in order and their whole-numbered vectors, by the vectors' length."""
    ids, vectors = rows.column("id").to_numpy(), rows.column("vector").combine_chunks()
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    found = {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        own = own[np.argsort(ids[own], kind="stable")]
        starts = (np.cumsum(lengths) - lengths)[own]
        found[length] = ids[own], np.floor(scale * values[starts[:, None] + np.arange(length)])
    return found


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; those too large for a long become the largest or smallest one."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 1 << 53:
        return (queries @ vectors.T).astype(np.int64)
    exact = [[min(max(sum(int(a) * int(b) for a, b in zip(q, v)), 1 - _LONG), _LONG - 1) for v in vectors] for q in queries]
    return np.array(exact, np.int64).reshape(len(queries), len(vectors))


def _product(k: int, scale: int):
    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        queries, vectors = _matrices(left, scale), _matrices(right, scale)
        ids, sizes, worse, found = [], [], [], []
        for length in queries.keys() & vectors.keys():
            (query_ids, query), (vector_ids, vector) = queries[length], vectors[length]
            for at in range(0, len(query_ids), TILE_QUERIES):
                own = query_ids[at : at + TILE_QUERIES]
                order = -1 - _scores(query[at : at + TILE_QUERIES], vector)  # lowest first, ties in order of id
                first, last = (np.searchsorted(vector_ids, own, side) for side in ("left", "right"))
                for i, row in enumerate(order):
                    others = len(row) - (last[i] - first[i])
                    row[first[i] : last[i]] = _LONG - 1  # the query's own rows come after all others
                    if others > k:
                        limit = np.partition(row, k - 1)[k - 1]
                        below, ties = np.flatnonzero(row < limit), np.flatnonzero(row == limit)[:k]
                        places = np.concatenate([below, ties])
                    else:
                        places = np.arange(len(row))
                    places = places[vector_ids[places] != own[i]]
                    places = places[np.lexsort((vector_ids[places], row[places]))][:k]
                    ids.append(own[i])
                    sizes.append(len(places))
                    worse.append(row[places])
                    found.append(vector_ids[places])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]))
        pairs = pa.StructArray.from_arrays([join(worse), join(found)], ["worse", "vec_id"])
        best = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pairs)
        return pa.table([pa.array(ids, pa.int64()), pa.array(np.full(len(ids), key[1].as_py(), np.int32)), best], ["query_id", "column", "best"])

    return run
