"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint takes, for each of 64 bits, the majority over the hashes of its word shingles, so
texts that share most shingles get fingerprints that differ in few bits.  Documents whose fingerprints differ
in at most two bits are linked, and a component of linked documents is a group of near-duplicates.

Finding the links compares no two fingerprints that cannot match:

1. Equal fingerprints are one entry of the index, however many documents share them.
2. The index's upper nodes are masked bit patterns.  Two differing bits leave at least two of four 16-bit blocks
   equal, so linked fingerprints meet in an upper node that fixes 32 bits; nodes with one member are pruned.
3. Below them, nodes fix 48 bits (six of eight 8-bit blocks).  Such a node has at most 2^16 members, which bounds
   what one task holds whatever the data.
4. Inside a node, fingerprints are sorted by Gray rank, so that neighbours share long patterns, and grouped into
   a tree whose nodes keep the bits all members share.  Pairs of tree nodes are compared from the top, adding up
   the differences in newly fixed bits; a pair of groups with more than two is dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.llm.grouping import connect, join_per_key
from mendspark.llm.text import or_empty
from mendspark.operators.clusters import connected_components
from mendspark.session import shared_dir, stored

MAX_BITS = 2
HASH_SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1_000_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of ``text``; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    votes, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a (signed) bigint."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(or_empty(text))


def _mask(free_blocks: tuple[int, ...], width: int) -> int:
    """Signed 64-bit mask with ones outside ``free_blocks``, blocks being ``width`` bits wide."""
    free = sum(((1 << width) - 1) << (width * b) for b in free_blocks)
    value = ~free & (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


# Free 16-bit blocks of the upper nodes, and under each the free 8-bit blocks of its lower nodes.
UPPER = list(combinations(range(4), 2))
LOWER: dict[int, list[tuple[int, int]]] = {k: [] for k in range(len(UPPER))}
for _pair in combinations(range(8), 2):
    LOWER[next(k for k, free in enumerate(UPPER) if {_pair[0] // 2, _pair[1] // 2} <= set(free))].append(_pair)


def _gray_rank(fp: Column) -> Column:
    """Position of ``fp`` in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _tree(node: np.ndarray, fp: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the leaves up: (shared bits, their pattern, first child, number of children)."""
    shared, pattern = np.full(len(fp), ~np.uint64(0)), fp
    levels = [(shared, pattern, np.arange(len(fp)), np.ones(len(fp), np.int64))]
    while True:
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        place = np.arange(len(node)) - np.repeat(first, np.diff(np.r_[first, len(node)]))
        start = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(pattern, start)
        zeros = np.bitwise_and.reduceat(~pattern & shared, start)
        shared = np.bitwise_and.reduceat(shared, start) & (ones | zeros)
        pattern, node = ones & shared, node[start]
        levels.append((shared, pattern, start, np.diff(np.r_[start, len(place)])))
        if len(first) == len(node):
            return levels


def linked_to(node: np.ndarray, fp: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to inside its node.

    ``node`` and ``fp`` are sorted by node, then Gray rank.  Pairs of groups wait on a stack in blocks of bounded
    size, so memory does not grow with the number of near pairs.
    """
    levels, label = _tree(node, fp), np.arange(len(fp))
    roots = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, roots, roots, np.zeros(len(roots), np.int64))]
    while stack:
        depth, a, b, apart = stack.pop()
        shared, _, start, size = levels[depth]
        if depth == 0:
            connect(label, a, b)
            continue
        pairs = size[a] * size[b]
        if pairs.sum() > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            stack += [(depth, a[:half], b[:half], apart[:half]), (depth, a[half:], b[half:], apart[half:])]
            continue
        of = np.repeat(np.arange(len(a)), pairs)
        k = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        x, y = start[a[of]] + k // size[b[of]], start[b[of]] + k % size[b[of]]
        known = (shared[a] & shared[b])[of]
        below, pattern = levels[depth - 1][:2]
        apart = apart[of] + np.bitwise_count((pattern[x] ^ pattern[y]) & below[x] & below[y] & ~known)
        near = (apart <= max_bits) & (x <= y)
        stack.append((depth - 1, x[near], y[near], apart[near]))
    return label


def _node_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside each (mask, pattern) node of a sorted partition, at most one per fingerprint."""
    rest = pd.DataFrame()

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        new = (rows[["mask", "pattern"]] != rows[["mask", "pattern"]].shift()).any(axis=1).to_numpy()
        to = linked_to(np.cumsum(new), rows["fp"].to_numpy().view(np.uint64))
        ids, moved = rows["doc_id"].to_numpy(), to != np.arange(len(to))
        return pd.DataFrame({"a": ids[moved], "b": ids[to[moved]]})

    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch.reset_index(drop=True)
        if not len(rows):
            continue
        last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["pattern"] == rows["pattern"].iloc[-1])
        rest = rows[last]
        if not last.all():
            yield links(rows[~last])
    if len(rest):
        yield links(rest.reset_index(drop=True))


def fingerprint_links(entries: DataFrame) -> DataFrame:
    """``(a, b)`` document links that connect all fingerprints within two bits of each other.

    ``entries`` has one row ``(fp, doc_id)`` per distinct fingerprint.  The links keep every component whole but
    do not list all its pairs: a node of n members gives fewer than n links.
    """
    upper = entries.select("fp", "doc_id", F.explode(F.array(*(
        F.struct(F.lit(k).alias("upper"), F.col("fp").bitwiseAND(F.lit(_mask(free, 16))).alias("pattern"))
        for k, free in enumerate(UPPER)))).alias("n")).select("fp", "doc_id", "n.upper", "n.pattern")
    shared = upper.groupBy("upper", "pattern").count().where("count > 1")
    lower = F.element_at(F.array(*(
        F.array(*(F.struct(F.lit(8 * i + j).alias("mask"), F.lit(_mask((i, j), 8)).alias("bits")) for i, j in LOWER[k]))
        for k in LOWER)), F.col("upper") + 1)
    nodes = (upper.join(shared, ["upper", "pattern"], "left_semi")
             .select("fp", "doc_id", F.explode(lower).alias("n"))
             .select("fp", "doc_id", "n.mask", F.col("fp").bitwiseAND(F.col("n.bits")).alias("pattern")))
    return (nodes.repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("fp")))
            .mapInPandas(_node_links, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document; the component is named by its smallest doc_id.

    NULL and empty texts have fingerprint zero and are near-duplicates of each other.  Repeated rows stay, with
    equal results.  Rows without a doc_id take the component of their fingerprint's other documents, NULL if there
    are none.  Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                              fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    entries = marked.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    components = connected_components(fingerprint_links(entries), "a", "b")
    named = (entries.join(components.select(F.col("id").alias("doc_id"), "cluster_id"), "doc_id", "left")
             .select("fp", "copies", F.coalesce("cluster_id", "doc_id").alias("component_id")))
    return (join_per_key(marked, stored(named, "simhash_components"), "fp", "copies")
            .select("doc_id", F.col("fp").alias("fingerprint"), "component_id"))
