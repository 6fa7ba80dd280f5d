"""Token counts of whole texts under a unigram model of a public vocabulary.

A text is split into pre-tokens, and each pre-token into the pieces with the highest total score. The
best way to reach a place depends only on what stands before it, so beginnings are kept and each shared
one is scored once. The pieces that end at a place are found backwards from it, up to where no piece has
such an ending. A piece's score is the logarithm of the share that Zipf's law gives to its rank in the
vocabulary.
"""

from __future__ import annotations

import base64
import math
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beginnings that a task keeps at most; then it forgets them all.
KEPT_BEGINNINGS = 1_500_000
#: Pre-tokens of more bytes are scored without being kept.
KEPT_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a file of lines with a piece in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class TokenCounter(dict):
    """Number of pieces of each pre-token met so far; a new one is counted when it is looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
        self.scores = {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}
        self.lacking = -2 * math.log(len(ranks) + 1)
        #: Every ending of a piece, with its score if it is a piece itself.
        self.endings = {piece[start:]: self.scores.get(piece[start:]) for piece in ranks for start in range(len(piece))}
        self.longest = max(map(len, ranks))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.beginnings = {b"": (0.0, 0)}

    def __missing__(self, pre_token: str) -> int:
        word = pre_token.encode()
        if len(word) > KEPT_BYTES:
            path = deque([(0.0, 0)], self.longest)
            for end in range(1, len(word) + 1):
                path.append(self._reached(word, end, lambda start: path[start - end]))
            return path[-1][1]
        if len(self.beginnings) >= KEPT_BEGINNINGS:
            self.forget()
        known, end = self.beginnings, len(word)
        while word[:end] not in known:
            end -= 1
        for end in range(end + 1, len(word) + 1):
            known[word[:end]] = self._reached(word, end, lambda start: known[word[:start]])
        self[pre_token] = found = known[word][1]
        return found

    def _reached(self, word: bytes, end: int, way_to: Callable[[int], tuple[float, int]]) -> tuple[float, int]:
        """Score and number of pieces of the best way to ``end``, from those to the places before it."""
        best, pieces = -math.inf, 0
        for start in range(end - 1, -1, -1):
            own = self.endings.get(word[start:end], math.inf)
            if own == math.inf:
                break
            if own is not None:
                score, count = way_to(start)
                if score + own > best:
                    best, pieces = score + own, count + 1
        if best == -math.inf:  # a byte that the vocabulary lacks is a piece of its own
            score, count = way_to(end - 1)
            return score + self.lacking, count + 1
        return best, pieces


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """One row per document: ``id``, ``n_pretokens`` and ``n_tokens``; null and empty texts have none.

    The vocabulary is read from ``ranks_path`` by the driver and sent to the executors; it must fit in
    memory, as a tokenizer's vocabulary does. Texts stay where they are; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, split = TokenCounter(shared.value), regex.compile(pattern)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = split.findall(text.as_py() or "")
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_pretokens", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("n_pretokens"), F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(of_batches, schema)
