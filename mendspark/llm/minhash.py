"""Near-duplicate documents by word shingles: banded MinHash, sequential Bayesian pruning, exact verification.

A document's set holds its distinct five-word shingles.  Two documents are linked when their sets' intersection is at
least 85 % of their union.  Following Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012):

1. Equal sets are one entry, however many documents have them.
2. Entries that agree in a whole band of minimum hashes meet in a bucket.
3. Inside a bucket, signatures are compared batch by batch.  After each batch a pair is dropped once its chance of being
   similar enough, given the agreements so far, falls below ``MISS``.
4. The pairs left over join entries into clusters.  Inside a cluster, whole sets decide which entries are linked.

A link is lost if no band agrees (one in a million at 85 %) or if the pair is dropped (one in ten thousand a batch).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.llm.grouping import connect, join_per_key, whole_groups
from mendspark.llm.text import or_empty
from mendspark.operators.clusters import connected_components
from mendspark.session import stored

SHINGLE_WORDS = 5
SIMILARITY = (85, 100)  # intersection over union, as a fraction
BANDS, BAND_ROWS = 24, 5
BATCH = 40  # hashes compared before each decision
MISS = 1e-4
BUCKET_MEMBERS = 4096  # larger buckets join a cluster as they are
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20  # of a cluster, compared at once
PAIRS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = 1 << 12



def _odd_numbers(*shape: int) -> np.ndarray:
    return np.random.default_rng(shape).integers(0, 1 << 64, shape, np.uint64) | np.uint64(1)


_MASKS, _FACTORS = _odd_numbers(2, BANDS * BAND_ROWS, 1)
_PLACES = _odd_numbers(SHINGLE_WORDS)  # of words in a shingle
_BAND_PLACES = _odd_numbers(BANDS, BAND_ROWS)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``text``; only A-Z change case, only ASCII white space separates."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    count = len(words) - size + 1
    sums = np.full(count, size, np.uint64)
    for k in range(size):
        sums = _mixed(sums + hashes[k:k + count] * _PLACES[k])
    return np.unique(sums)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each of the random functions."""
    least = np.full(len(_MASKS), ~np.uint64(0))
    for k in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, ((shingles[k:k + SHINGLES_AT_ONCE] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return least


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def _signature(text: str) -> tuple:
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, None, None, None
    least = minimum_hashes(shingles)
    buckets = _mixed((least.reshape(BANDS, BAND_ROWS) * _BAND_PLACES).sum(axis=1, dtype=np.uint64))
    return len(shingles), set_id(shingles), (least >> np.uint64(32)).astype(np.uint8).tobytes(), buckets.view(np.int64)


def signature(text: Column) -> Column:
    """Size, hash, signature and buckets of a text's shingle set; the last three are NULL for an empty set."""
    @F.pandas_udf("n_shingles long, set_id long, signature binary, buckets array<long>")
    def signatures(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(map(_signature, texts), columns=["n_shingles", "set_id", "signature", "buckets"], dtype=object)
        return found.astype({"n_shingles": "int64", "set_id": "Int64"})

    return signatures(or_empty(text))


def least_agreements(similarity: float, miss: float = MISS) -> list[int]:
    """After each batch, the fewest agreeing hashes with which a pair still has a chance of ``miss`` to be that similar.

    The chance follows from a uniform prior on the similarity.  One in 256 unequal hashes agrees in the byte compared.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    agree = grid + (1 - grid) / 256
    needed = []
    for seen in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        for agreed in range(seen + 1):
            weight = agreed * np.log(agree) + (seen - agreed) * np.log1p(-agree)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        needed.append(agreed)
    return needed


def _pairs(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of both members of all pairs inside groups, in blocks of bounded size."""
    partners = np.repeat(first + size, size) - np.arange(size.sum()) - 1  # of each member, behind it
    ends = np.cumsum(partners)
    start = 0
    while start < len(partners):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE)))
        a = np.repeat(np.arange(start, stop), partners[start:stop])
        behind = np.arange(len(a)) - np.repeat(np.cumsum(partners[start:stop]) - partners[start:stop], partners[start:stop])
        yield a, a + 1 + behind
        start = stop


def _likely_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join the members of a bucket whose signatures leave them a chance, at most one per member."""
    needed = least_agreements(SIMILARITY[0] / SIMILARITY[1])
    for rows, first in whole_groups(batches, ["bucket"]):
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        label = np.arange(len(rows))
        for a, b in _pairs(first, np.diff(np.r_[first, len(rows)])):
            agreed = np.zeros(len(a), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                agreed += (signatures[a, part] == signatures[b, part]).sum(axis=1)
                left = agreed >= least
                a, b, agreed = a[left], b[left], agreed[left]
            connect(label, a, b)
        ids, moved = rows["id"].to_numpy(), label != np.arange(len(label))
        yield pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def _likely_clusters(entries: DataFrame) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` of entries that may be linked to others of their cluster."""
    met = entries.select("id", F.explode("buckets").alias("bucket"))
    buckets = stored(met.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("first"))
                     .where("members > 1"), "minhash_buckets")
    shared = stored(join_per_key(met, buckets, "bucket", "members").where("members > 1"), "minhash_shared")
    small = shared.where(F.col("members") <= BUCKET_MEMBERS).join(entries.select("id", "signature"), "id")
    links = (small.select("bucket", "id", "signature").repartition("bucket").sortWithinPartitions("bucket", "id")
             .mapInPandas(_likely_links, "a long, b long"))
    large = shared.where(F.col("members") > BUCKET_MEMBERS).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(links.unionByName(large), "a", "b")


def linked_sets(sets: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """For each set the index of the first one it is connected to by links.

    ``side`` is 0, 1 or 2: sets of side 0 are not compared with each other, nor those of side 1.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(-sizes, kind="stable")  # the largest first: the rest fits into one array of marks
    known, place = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    starts = np.cumsum(sizes[order]) - sizes[order]
    label, marks = np.arange(len(sets)), np.zeros(len(known), np.int64)
    for at, k in enumerate(order[:-1]):
        rest = order[at + 1:]
        if (label[rest] == label[k]).all():
            break
        own = place[starts[at]:starts[at] + sizes[k]]
        marks[own] = 1
        both = np.add.reduceat(marks[place[starts[at + 1]:]], starts[at + 1:] - starts[at + 1])
        marks[own] = 0
        near = SIMILARITY[1] * both >= SIMILARITY[0] * (sizes[k] + sizes[rest] - both)
        near &= (side[rest] != side[k]) | (side[k] == 2)
        connect(label, np.full(near.sum(), k), rest[near])
    return label


def _exact_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the documents of a block, found on their whole sets, at most one per document."""
    for rows, first in whole_groups(batches, ["cluster_id", "low", "high"]):
        sets = [shingle_set(text) for text in rows["text"]]
        # Where a doc_id has several texts, its entry stands for one of them.
        right = np.array([len(s) > 0 and set_id(s) == own for s, own in zip(sets, rows["set_id"])])
        side = np.where(rows["low"] == rows["high"], 2, (rows["block"] == rows["high"]).astype(int))
        for start, stop in zip(first, np.r_[first[1:], len(rows)]):
            members = start + np.flatnonzero(right[start:stop])
            if len(members) > 1:
                label = linked_sets([sets[k] for k in members], side[members])
                ids, moved = rows["id"].to_numpy()[members], label != np.arange(len(label))
                yield pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def _verified_links(documents: DataFrame, entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links inside clusters, from whole texts.  A large cluster is compared in blocks, one pair of blocks at a time."""
    members = stored(entries.select("id", "set_id", "n_shingles").join(clusters, "id"), "minhash_members")
    sizes = stored(members.groupBy("cluster_id").agg(F.count("*").alias("sets"), F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")),
        "minhash_clusters")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = join_per_key(members.drop("cluster_size"), sizes, "cluster_id", "sets").withColumn("block", block)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed, "id")
    return (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cluster_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "id", "set_id", "text")
            .repartition("cluster_id", "low", "high").sortWithinPartitions("cluster_id", "low", "high", "id")
            .mapInPandas(_exact_links, "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document; a component is named by its smallest doc_id, which is kept.

    NULL texts and texts without words have an empty set and are linked with nothing.  Repeated rows stay, with equal
    results.  Rows without a doc_id take the component of documents with an equal set; where there are none,
    ``component_id`` is NULL and the row is kept.  Other columns are ignored.
    """
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), signature(F.col("text")).alias("s"))
    marked = stored(found.select("doc_id", "s.*"), "minhash_signatures")
    named = marked.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    first = F.min_by(F.struct(F.col("doc_id").alias("id"), "n_shingles", "signature", "buckets"), "doc_id")
    entries = stored(named.groupBy("set_id").agg(F.count("*").alias("copies"), first.alias("entry"))
                     .select("set_id", "copies", "entry.*"), "minhash_entries")
    links = _verified_links(documents, entries, _likely_clusters(entries))
    components = connected_components(links, "a", "b").select("id", "cluster_id")
    groups = stored(entries.join(components, "id", "left")
                    .select("set_id", "copies", F.coalesce("cluster_id", "id").alias("component_id")), "minhash_groups")
    whole = join_per_key(marked.select("doc_id", "n_shingles", "set_id"), groups, "set_id", "copies")
    component = F.coalesce("component_id", "doc_id")
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
