"""Spelling variants: equal to comparing all pairs of words, on made-up words close to each other."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from mendspark.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", max_size=6), min_size=1, max_size=40))
def test_composition_accepts_exactly_the_pairs_one_edit_apart(words):
    words = sorted(words)
    want = {(i, j) for j in range(len(words)) for i in range(j) if one_edit_apart(words[i], words[j])}
    assert spelling.one_edit_pairs(words) == want


def test_acceptor_is_minimal():
    # Both first letters lead to the same rests: initial state, after one letter, after two, and the end.
    assert len(spelling.minimal_acceptor(["ax", "axe", "bx", "bxe"])) == 4


def test_variants_equal_those_of_all_pairs(spark):
    random.seed(5)
    counts = {}
    for _ in range(300):
        word = "".join(random.choice("abcé") for _ in range(random.choice((6, 6, 7, 8))))
        counts[word] = random.choice((5, 6, 30, 170, 900))
    counts |= {"repair": 625, "repairs": 125, "repairss": 25, "xrepairss": 5, "s" * 3000: 5, "s" * 3001: 40}
    occurrences = [word for word, n in counts.items() for _ in range(n)]
    random.shuffle(occurrences)
    texts = [" 1".join(w.upper() if w.isascii() and k % 2 else w for w in occurrences[k:k + 50]) for k in range(0, len(occurrences), 50)]
    rows = [(text,) for text in [*texts, None, "", "tiny", "seldom " * 4]]
    found = spelling.group_variants(spark.createDataFrame(rows, "text string"))
    assert {tuple(row) for row in found.collect()} == plain_variants(counts)


def test_texts_without_words(spark, no_documents):
    assert spelling.group_variants(no_documents).count() == 0
