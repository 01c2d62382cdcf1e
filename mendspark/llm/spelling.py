"""Spelling variants of a corpus vocabulary, found by composing finite-state machines.

Words one edit apart are the pairs accepted by the composition of the vocabulary's acceptor, a transducer that changes,
inserts or deletes one character, and the acceptor again.  Two such words share their first half or, read backwards,
their last half.  So the composition splits by the state that a shared half leads to: each task builds the minimal
acceptor of what can follow that half and enumerates the accepted pairs.  No other words are compared.

A rare word takes the form of the most frequent word next to it; following forms leads to its root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.llm.grouping import whole_groups
from mendspark.llm.text import or_empty
from mendspark.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_LETTERS = "[^a-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 6, 5
FORM_FACTOR = 5  # how much more frequent a word's form is

State = tuple[bool, tuple[tuple[str, int], ...]]  # whether a word ends here; next characters and their states


def minimal_acceptor(words: list[str]) -> list[State]:
    """The states of the smallest automaton that accepts exactly ``words``, which are sorted and distinct.

    States come after all that they lead to, so the last one is the initial state.
    """
    known: dict[State, int] = {}
    path: list[list] = [[False, []]]
    before = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, following = path.pop()
            state = known.setdefault((ends, tuple(following)), len(known))
            path[-1][1].append((before[len(path) - 1], state))

    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        before = word
    close(0)
    known.setdefault((path[0][0], tuple(path[0][1])), len(known))
    return list(known)


def one_edit_pairs(words: list[str]) -> set[tuple[int, int]]:
    """Positions of all pairs of ``words`` (sorted, distinct) that one changed, inserted or deleted character parts.

    For every state of the acceptor, ``near`` holds the pairs that the composition accepts from it with the edit still to
    come, as places among the words that can follow the state.
    """
    states = minimal_acceptor(words)
    count: list[int] = []
    step: list[dict[str, tuple[int, int]]] = []  # by character: the next state, and how many words sort before its own
    for ends, following in states:
        before, steps = int(ends), {}
        for character, state in following:
            steps[character] = state, before
            before += count[state]
        step.append(steps)
        count.append(before)

    def same_rest(p: int, q: int, at_p: int, at_q: int) -> Iterator[tuple[int, int]]:
        """Words accepted from both states, once the edit is made."""
        waiting = [(p, q, at_p, at_q)]
        while waiting:
            p, q, at_p, at_q = waiting.pop()
            if p == q:
                yield from zip(range(at_p, at_p + count[p]), range(at_q, at_q + count[q]))
                continue
            if states[p][0] and states[q][0]:
                yield at_p, at_q
            for character in step[p].keys() & step[q].keys():
                (next_p, more_p), (next_q, more_q) = step[p][character], step[q][character]
                waiting.append((next_p, next_q, at_p + more_p, at_q + more_q))

    near: list[list[tuple[int, int]]] = []
    for p, steps in enumerate(step):
        after = list(steps.values())
        found = [(a + at, b + at) for state, at in after for a, b in near[state]]
        for k, (state, at) in enumerate(after):
            found += same_rest(p, state, 0, at)
            for other, other_at in after[k + 1:]:
                found += same_rest(state, other, at, other_at)
        near.append(list(set(found)) if len(found) > 1 else found)
    return {(min(pair), max(pair)) for pair in near[-1]}


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both directions of the pairs that share the half their rows are grouped by."""
    for rows, first in whole_groups(batches, ["length", "backwards", "half"]):
        found = []
        paths, counts = rows["path"].tolist(), rows["n"].tolist()
        for start, stop in zip(first, np.r_[first[1:], len(rows)]):
            if stop - start < 2:
                continue
            length, backwards = int(rows["length"].iat[start]), bool(rows["backwards"].iat[start])
            half = length // 2
            members = sorted((paths[k][half:], k) for k in range(start, stop))
            for i, j in one_edit_pairs([rest for rest, _ in members]):
                a, b = members[i][1], members[j][1]
                if min(len(paths[a]), len(paths[b])) > length:  # found where their own length is the shorter one
                    continue
                u, v = (paths[a][::-1], paths[b][::-1]) if backwards else (paths[a], paths[b])
                if backwards and u[:half] == v[:half]:  # found forwards
                    continue
                found += [(u, v, counts[b]), (v, u, counts[a])]
        yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``vocabulary (word, n)`` and those one edit away."""
    size = F.length("word")
    halves = F.array(*(F.struct(length.alias("length"), F.lit(backwards).alias("backwards"),
                                (F.reverse("word") if backwards else F.col("word")).alias("path"))
                       for length in (size, size - 1) for backwards in (False, True)))
    placed = vocabulary.select("n", F.explode(halves).alias("at")).select("n", "at.*").where("length > 0")
    keys = ["length", "backwards", "half"]
    return (placed.withColumn("half", F.substring(F.col("path"), F.lit(1), F.floor(F.col("length") / 2).cast("int")))
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(_near_words, "word string, near string, near_n long"))


def vocabulary(texts: DataFrame) -> DataFrame:
    """``(word, n)``: runs of letters in ``text``, A-Z in lower case, with enough letters and occurrences."""
    runs = F.split(F.translate(or_empty(F.col("text")), UPPER, LOWER), NOT_LETTERS)
    return (texts.select(F.explode(F.filter(runs, lambda run: F.length(run) >= LEAST_LETTERS)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def group_variants(texts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the vocabulary of ``texts``.

    ``form`` is the most frequent word one edit away (of equal ones the smallest), if it is ``FORM_FACTOR`` times as
    frequent as the word; else NULL.  ``root`` is the last word that forms lead to.  NULL and empty texts have no words.
    """
    words = stored(vocabulary(texts), "spelling_vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = words.join(near, "word", "left").withColumn("often", -F.col("best.order") >= FORM_FACTOR * F.col("n"))
    formed = stored(formed.select("word", F.when(F.col("often"), F.col("best.near")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(F.col("often"), -F.col("best.order")).alias("form_n")), "spelling_forms")
    # Each form is several times as frequent as the last, so chains are short; a round doubles the steps followed.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
