"""Groups of spellings against all edits of every word, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridcast.llm.spelling_variants import LETTERS, group_variants


def plain(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {}
    for word in counts:
        cuts = range(len(word) + 1)
        edits = {word[:i] + word[i + 1 :] for i in cuts} | {word[:i] + c + word[i + skip :] for i in cuts for c in LETTERS for skip in (0, 1)}
        near[word] = sorted(edits & counts.keys() - {word}, key=lambda other: (-counts[other], other))
    form = {word: found[0] for word, found in near.items() if found and counts[found[0]] >= 2 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("most_words", [10_000_000, 150])
def test_groups_match_all_edits(spark, most_words):
    rng = random.Random(3)
    letters = "abcdeABÀéÿ×"
    words = ["".join(rng.choice(letters[: rng.choice([3, 11])]) for _ in range(rng.randrange(3, 9))) for _ in range(500)]
    texts = [rng.choice(" \n.ß1").join(rng.choices(words, k=200)) for _ in range(60)]
    texts += ["cabbage " * 40, "cabbege " * 15, "cebbege " * 5, None, "", "12 ?", "aaaaaa " * 50, "aaaaa " * 9, "aaaa " * 9, texts[0], texts[0], ("long" * 50 + " ") * 3, ("long" * 50 + "x ") * 9]
    rows = spark.createDataFrame([(text, "kept") for text in texts], "text string, word string").repartition(4)
    found = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(rows, most_words=most_words).collect()}
    assert found == plain(texts)
    assert ("cebbege", "cabbege", "cabbage", 5, 1, 15) in found


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
