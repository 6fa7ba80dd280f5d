"""The tree of beginnings that conversations share, to see what computing each beginning once would save.

Conversations are sorted by their turns, so that all with one beginning stand together. How many turns
each shares with the one before it goes into a sparse table of range minima. Each beginning then finds the
first and the last conversation that has it by two binary searches of its own, and prefix sums over that
interval give its numbers. Spark sorts and spreads the conversations; tasks work on blocks of them, and
beginnings that run across blocks are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpointed

#: Turns that a task works on at a time.
BLOCK_TURNS = 500_000
#: Conversations that are added to a block at a time.
STEP = 100
#: Ids that go into one row while the ids of a beginning across blocks are put together.
IDS_PER_ROW = 2000
#: Bytes that stand for a turn.
_TURN = 16

_NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "depth long, conv_id long, parent_conv_id long, " + ", ".join(f"{c} long" for c in _NUMBERS) + ", ends string"
_FOUND = f"block long, place int, piece int, parent_place int, key binary, parent_key binary, {_NODE}"


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, from no turn (``depth`` 0) to whole conversations.

    ``turns_col`` is an array of structs with ``role`` and ``text``, in order; turns are equal if both are,
    and null counts as empty. ``n_convs`` conversations have the beginning, ``conv_id`` is their smallest
    id and ``parent_conv_id`` that of the beginning one turn shorter. ``n_children`` beginnings are one turn
    longer. Of it and all longer ones, ``n_leaves`` aren't continued, and ``saved_tokens`` adds up the bytes
    of each one's last text times the conversations that needn't compute it again. ``ends_sha256`` is a
    checksum of the ids, ascending, of conversations that end here.

    Null or empty conversations have the beginning without turns. Rows without an id are left out; rows
    with the same id count as separate conversations. Without conversations there is no beginning.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce(turns_col, F.array())
    digest = lambda t: F.left(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), F.lit(2 * _TURN))
    path = F.unhex(F.array_join(F.transform(turns, digest), ""))
    rows = conversations.where(F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), path.alias("path"), F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes"))
    rows = checkpointed(rows).repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    rows = checkpointed(rows.withColumn("part", F.spark_partition_id()))
    found = checkpointed(rows.mapInArrow(_beginnings(_seams(rows), block_turns), _FOUND))

    crossing = found.where("key is not null")
    whole = crossing.repartition("key").sortWithinPartitions("key", "block", "piece").mapInArrow(_put_together, f"key binary, parent_key binary, {_NODE}")
    whole = checkpointed(whole)
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    crossing_ids = crossing.where("piece = 0").join(whole.select("key", F.col("conv_id").alias("whole_id")), "key").select("block", F.col("place").alias("parent_place"), "whole_id")
    inside = found.where("key is null").join(crossing_ids, ["block", "parent_place"], "left").withColumn("parent_conv_id", F.coalesce("whole_id", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_NUMBERS, F.col("ends").alias("ends_sha256")]
    return inside.select(*columns).unionByName(whole.drop("parent_conv_id").join(parents, "parent_key", "left").select(*columns))


def _seams(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition: turns that its first conversation shares with the one before it, and that one's length."""
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))  # a row per partition

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, first, before in zip(*(column.to_pylist() for column in batch.columns)):
                found.append({"part": part, "shared": -1 if before is None else _shared(before, first), "length": -1 if before is None else len(before) // _TURN})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int32()), ("shared", pa.int64()), ("length", pa.int64())]))

    return {row.part: (row.shared, row.length) for row in ends.mapInArrow(shared, "part int, shared long, length long").collect()}


def _shared(a: bytes, b: bytes) -> int:
    """Turns at the beginning of both paths."""
    size = min(len(a), len(b))
    differs = np.any(_turns(a[:size]) != _turns(b[:size]), axis=1)
    return int(np.argmax(differs)) if differs.any() else size // _TURN


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, _TURN // 8)


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2^k values from i on."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value of each interval, by two overlapping entries."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    found = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        found[at] = np.minimum(table[k][first[at]], table[k][last[at] + 1 - (1 << int(k))])
    return found


def _last(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row that shares ``depth`` turns with ``row``, by binary search to the right."""
    end = row.copy()
    for k in reversed(range(len(table))):
        near = np.flatnonzero(end + (1 << k) < len(table[0]))
        near = near[table[k][end[near] + 1] >= depth[near]]
        end[near] += 1 << k
    return end


def _first(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first row that shares ``depth`` turns with ``row``, by binary search to the left."""
    start = row.copy()
    for k in reversed(range(len(table))):
        near = np.flatnonzero(start - (1 << k) >= 0)
        near = near[table[k][start[near] + 1 - (1 << k)] >= depth[near]]
        start[near] -= 1 << k
    return start


def _beginnings(seams: dict[int, tuple[int, int]], block_turns: int):
    """Beginnings of the conversations of each block; those that reach the block's edge come with a ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, number, seam = [], 0, 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                held.append(batch.slice(at, STEP))
                turns += held[-1].num_rows + len(pc.list_flatten(held[-1].column("sizes")))
                if turns >= block_turns:
                    seam = yield from block(held, number, seam)
                    held, turns, number = [], 0, number + 1
        if held:
            yield from block(held, number, seam)

    def block(held: list[pa.RecordBatch], number: int, seam: bytes | None) -> Iterator[pa.RecordBatch]:
        """Returns the last path, from which the next block takes its seam."""
        table = pa.Table.from_batches(held)
        part, paths = table["part"][0].as_py(), table["path"].to_pylist()
        shared, before = seams[part] if seam is None else (_shared(seam, paths[0]), len(seam) // _TURN)
        ids, sizes = table["id"].to_numpy(), pc.list_flatten(table["sizes"]).to_numpy().astype(np.int64)
        yield from _of_block(part << 32 | number, ids, paths, sizes, shared, before)
        return paths[-1]

    return run


def _neighbours(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each row but the first shares with the row before it."""
    shared = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(shared)), shared)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    differs = np.flatnonzero(np.any(turns[starts[1:][row] + at] != turns[starts[:-1][row] + at], axis=1))
    rows, first = np.unique(row[differs], return_index=True)
    shared[rows] = at[differs[first]]
    return shared


def _keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path."""
    state = hashlib.sha256()
    found = [state.digest()[:_TURN]]
    for at in range(0, len(path), _TURN):
        state.update(path[at : at + _TURN])
        found.append(state.digest()[:_TURN])
    return found


def _of_block(block: int, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, shared: int, before: int) -> Iterator[pa.RecordBatch]:
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // _TURN
    rows, starts = len(paths), np.cumsum(lengths) - lengths
    common = np.concatenate([[shared], _neighbours(_turns(b"".join(paths)), starts, lengths)])
    previous = np.concatenate([[before], lengths[:-1]])
    minima, least_ids = _minima(common), _minima(ids)

    # Every beginning stands at the first row that has it; the first row has all of its own.
    lowest = common + 1
    lowest[0] = 0
    count = lengths - lowest + 1
    row = np.repeat(np.arange(rows), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - lowest, count)
    begun = (row == 0) & (depth <= shared)  # in an earlier block
    last = _last(minima, row, depth)
    up = depth - 1
    first_up, last_up = _first(minima, row, up), _last(minima, row, up)
    open_, open_up = begun | (last == rows - 1), (last_up == rows - 1) | ((first_up == 0) & (up <= shared))

    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    after = np.where(begun, row, row + 1)  # rows that don't begin this beginning
    codes = np.sort((depth * rows + row)[~begun])
    n_children = np.searchsorted(codes, (depth + 1) * rows + last, "right") - np.searchsorted(codes, (depth + 1) * rows + row, "left")
    leaves = sums((lengths > common).astype(np.int64) - ((common == previous) & (lengths > previous)))
    n_leaves = leaves[last + 1] - leaves[after] + ~begun
    until = sums(sizes)
    bytes_to = lambda row, depth: until[starts[row] + np.maximum(depth, 0)] - until[starts[row]]
    every, all_bytes = np.arange(rows), until[starts + lengths] - until[starts]
    total, distinct, above = sums(all_bytes), sums(all_bytes - bytes_to(every, common)), bytes_to(row, up)
    n_convs = last - row + 1
    saved = total[last + 1] - total[row] - n_convs * above - (distinct[last + 1] - distinct[after]) - np.where(begun, 0, all_bytes[row] - above)

    # Ids of the conversations that end here: a run of equal rows.
    new_run = np.append(np.flatnonzero(~((common == lengths) & (previous == lengths))), rows)
    ending = np.flatnonzero(depth == lengths[row])
    run_end = new_run[np.searchsorted(new_run, row[ending], "right")]
    ends: list[str | None] = [hashlib.sha256(b"").hexdigest()] * len(row)
    pieces: dict[int, list[str]] = {}
    for node, i, j in zip(ending.tolist(), row[ending].tolist(), run_end.tolist()):
        if open_[node]:
            pieces[node] = [",".join(map(str, ids[at : min(at + IDS_PER_ROW, j)].tolist())) for at in range(i, j, IDS_PER_ROW)]
        else:
            ends[node] = hashlib.sha256(",".join(map(str, ids[i:j].tolist())).encode()).hexdigest()

    # Beginnings of the last row have places from 0 on, other ones of the first row have negative ones.
    place = np.where(last == rows - 1, depth, -1 - depth)
    place_up = np.where(last_up == rows - 1, up, -1 - up)
    conv_id, parent_id = _least(least_ids, row, last), _least(least_ids, first_up, last_up)
    inside = np.flatnonzero(~open_)
    columns = [depth, conv_id, parent_id, n_convs, n_children, n_leaves, saved]
    schema = _arrow_schema(_FOUND)
    nothing = lambda name, size: pa.nulls(size, schema.field(name).type)
    n = len(inside)
    arrays = [pa.array(np.full(n, block)), nothing("place", n), nothing("piece", n), pa.array(place_up[inside].astype(np.int32), mask=~open_up[inside]), nothing("key", n), nothing("parent_key", n)]
    yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(c[inside]) for c in columns), pa.array([ends[i] for i in inside], pa.string())], schema=schema)

    left, right = _keys(paths[0]), _keys(paths[-1])
    found = []
    for node in np.flatnonzero(open_).tolist():
        keys = right if last[node] == rows - 1 else left
        own = {"block": block, "place": int(place[node]), "key": keys[depth[node]], "parent_key": keys[up[node]] if depth[node] else None}
        values = dict(zip(["depth", "conv_id", "parent_conv_id", *_NUMBERS], (int(c[node]) for c in columns)))
        for piece, text in enumerate(pieces.get(node, [""])):
            found.append(own | (values if piece == 0 else values | dict.fromkeys(_NUMBERS, 0)) | {"piece": piece, "ends": text})
    for at in range(0, len(found), 1000):
        yield pa.RecordBatch.from_pylist(found[at : at + 1000], schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each beginning, which come one after the other in the order of their ids."""
    schema = _arrow_schema(f"key binary, parent_key binary, {_NODE}")
    node, checksum, empty, done = None, hashlib.sha256(), True, []
    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node:
                    done.append(node | {"ends": checksum.hexdigest()})
                node, checksum, empty = {name: part[name] for name in schema.names}, hashlib.sha256(), True
            else:
                node |= {name: node[name] + part[name] for name in _NUMBERS}
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                checksum.update((part["ends"] if empty else "," + part["ends"]).encode())
                empty = False
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if node:
        done.append(node | {"ends": checksum.hexdigest()})
    yield pa.RecordBatch.from_pylist(done, schema)
