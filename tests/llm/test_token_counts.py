"""Token counts against trying every way to split a pre-token."""

from __future__ import annotations

import base64
import math
from itertools import combinations

from gridcast.llm import token_counts


def best_split(word: bytes, scores: dict[bytes, float], lacking: float) -> tuple[float, int]:
    ways = []
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[i:j] for i, j in zip((0, *cuts), (*cuts, len(word)))]
            if all(p in scores or len(p) == 1 for p in parts):
                ways.append((sum(scores.get(p, lacking) for p in parts), len(parts)))
    return max(ways, default=(0, 0))


def test_counts_equal_the_best_of_all_splits(spark, tmp_path, monkeypatch):
    pieces = [b"a", b"b", b" ", b"the", b" the", b"he", b"th", b"ab", b"abab", b"ba", b"e", b"t", b"h", b"ther", b"re", b"r", b"\xc3", b"\xc3\xa9"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    counter = token_counts.TokenCounter(token_counts.read_ranks(str(path)))
    words = ["a", "the", " there", "ababab", "bababba", "theréz", "", "thethere", "zé"]
    for kept in (64, 2):
        monkeypatch.setattr(token_counts, "KEPT_BYTES", kept)
        counter.forget()
        for word in words * 2:
            assert counter[word] == best_split(word.encode(), counter.scores, -2 * math.log(len(pieces) + 1))[1]
    texts = [None, "", "the there", "the there", "a" * 200_000, " \n\n ab's", "漢字"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.id: (r.n_pretokens, r.n_tokens) for r in token_counts.count_tokens(docs, str(path)).collect()}
    assert found[0] == found[1] == (0, 0) and found[2] == found[3] and found[4] == (1, 200_000) and found[6] == (1, 6)
    assert found[2] == (2, counter["the"] + counter[" there"])
    assert token_counts.count_tokens(docs.limit(0), str(path)).collect() == []


def test_only_endings_of_pieces_are_looked_up():
    looked_up = []

    class Endings(dict):
        def get(self, ending, default=None):
            looked_up.append(ending)
            return super().get(ending, default)

    counter = token_counts.TokenCounter({b"a": 0, b"b": 1, b"ab": 2, b"c" * 60: 3})
    counter.endings = Endings(counter.endings)
    assert counter["ab" * 30] == 30
    assert len(looked_up) <= 3 * 60
    looked_up.clear()
    assert counter["ab" * 30 + "a"] == 31 and len(looked_up) <= 3
