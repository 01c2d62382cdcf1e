"""Pack tokenized documents into as few fixed-length training sequences as possible.

Packing depends only on how many documents there are of each length, and there are at most ``capacity`` lengths.
The plan is therefore made on a histogram of bounded size and then carried out by joins over all documents.

The plan follows the linear grouping scheme of de la Vega and Lueker (1981):

1. Large lengths, in descending order, are cut into groups of equal cardinality and rounded up to each group's
   largest, which leaves few sizes.
2. For these sizes, column generation finds the mix of configurations (how many of each size share a sequence)
   that needs the fewest sequences.
3. Actual documents take the places of the rounded ones, which leaves more room than planned; the smallest place
   of each configuration stays open to use that room.
4. Everything left, small documents above all, goes in descending order where it fits best.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.llm.text import or_empty
from mendspark.session import shared_dir

CAPACITY = 2048
LARGE = CAPACITY // 3
GROUPS = 128
SALTS = 1024

# How byte-level BPE vocabularies of the GPT-2 kind split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. No token of that split holds a character before white space and one after its start.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


LONG_CHUNK = 100_000


def _bytes_by_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + k): byte for k, byte in enumerate(others)}


class ChunkEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, remembering the chunks between white space.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer.  Encoding a chunk once and looking it up afterwards gives
    the ids of encoding whole texts, several times faster.  Special tokens are recognized by their strings.
    """

    def __init__(self, tokenizer: str, remember: int = 1_000_000):
        import tiktoken
        with open(tokenizer, encoding="utf-8") as file:
            described = json.load(file)
        self.path, self.remember, self.patient = tokenizer, remember, None
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        byte = _bytes_by_character()
        ids = {bytes(byte[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=self.special)

    def _ids_of_long(self, chunk: str) -> list[int]:
        """The fast encoder's pattern runs out of stack in very long runs of white space; this one takes its time."""
        from tokenizers import Tokenizer
        self.patient = self.patient or Tokenizer.from_file(self.path)
        return self.patient.encode(chunk, add_special_tokens=False).ids

    def __missing__(self, chunk: str) -> bytes:
        if len(chunk) > LONG_CHUNK:
            return array("I", self._ids_of_long(chunk)).tobytes()
        if any(token in chunk for token in self.special):
            ids = self.encoding.encode(chunk, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(chunk)
        found = self[chunk] = array("I", ids).tobytes()
        return found

    def __call__(self, text: str) -> bytes:
        if len(self) > self.remember:
            self.clear()
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut only if too long.

    Of a document that is cut, the first piece takes the remainder and all others are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ChunkEncoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], map(encode, batch["text"])):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in
                         enumerate(zip(cuts, cuts[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), or_empty(F.col("text")).alias("text")) \
        .mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within ``capacity`` that is worth most (a knapsack with repeats)."""
    most = capacity // sizes.min()
    before = np.arange(capacity + 1)[None, :] - sizes[:, None]
    best, took = np.zeros(capacity + 1), []
    for _ in range(most):
        gain = np.where(before >= 0, best[np.maximum(before, 0)] + worth[:, None], -1.0)
        pick = gain.argmax(0)
        better = gain[pick, np.arange(capacity + 1)] > best + 1e-12
        took.append(np.where(better, pick, -1))
        best = np.where(better, gain[pick, np.arange(capacity + 1)], best)
    counts, room = np.zeros(len(sizes)), capacity
    for picks in reversed(took):
        if picks[room] >= 0:
            counts[picks[room]] += 1
            room -= sizes[picks[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, rounded down from the optimum of the linear program."""
    basis = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(basis)
    for _ in range(60 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_configuration(sizes, worth, capacity)
        if worth @ new <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, new)
        limit = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limit.argmin())
        used = np.maximum(used - limit[out] * change, 0)
        used[out], basis[:, out] = limit[out], new
    return [(basis[:, k].astype(int), int(used[k] + 1e-9)) for k in range(len(sizes)) if used[k] >= 1]


def plan(counts: dict[int, int], capacity: int = CAPACITY, large: int = LARGE, groups: int = GROUPS) -> pd.DataFrame:
    """Where the documents of each length go: ``length, first_rank, last_rank, sequence, offset``.

    The documents ranked ``first_rank`` to ``last_rank`` of a length go one each into consecutive sequences from
    ``sequence`` on, at ``offset``.  Rows depend on the number of lengths, not on that of documents.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    left, placed, free, next_sequence = dict(counts), dict.fromkeys(counts, 0), {}, 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], placed[length] + n - 1, sequence, offset))
        placed[length] += n
        left[length] -= n

    big = sorted((length for length in counts if length > large), reverse=True)
    total = sum(counts[length] for length in big)
    members: list[list[list[int]]] = []  # per group its [length, count], in descending order
    for length in big:
        rest = counts[length]
        while rest:
            filled = sum(n for _, n in members[-1]) if members else 0
            if not members or filled >= -(-total // groups):
                members.append([])
                filled = 0
            n = min(rest, -(-total // groups) - filled)
            members[-1].append([length, n])
            rest -= n
    by_size: dict[int, list[list[int]]] = {}
    for group in members:
        by_size.setdefault(group[0][0], []).extend(group)
    sizes = np.array(list(by_size), int)
    demand = np.array([sum(n for _, n in group) for group in by_size.values()], float)
    for counts_of, times in configurations(sizes, demand, capacity) if len(sizes) else []:
        if counts_of.sum() < 2:
            continue
        filled = [(next_sequence, times, 0)]
        next_sequence += times
        for size in np.repeat(sizes, counts_of)[:-1]:  # the last place waits for the best fit
            group, after = by_size[int(size)], []
            for sequence, n, offset in filled:
                while n and group:
                    take = min(n, group[0][1])
                    put(group[0][0], take, sequence, offset)
                    after.append((sequence, take, offset + group[0][0]))
                    group[0][1] -= take
                    sequence, n = sequence + take, n - take
                    if not group[0][1]:
                        group.pop(0)
                if n:
                    after.append((sequence, n, offset))
            filled = after
        for sequence, n, offset in filled:
            free.setdefault(capacity - offset, []).append((sequence, n))
    for length in sorted(left, reverse=True):
        while left[length]:
            room = min((r for r, found in free.items() if r >= length and found), default=None)
            if room is None:
                free.setdefault(capacity, []).append((next_sequence, max(1, left[length] // (capacity // length))))
                next_sequence += free[capacity][-1][1]
                continue
            sequence, n = free[room].pop()
            take = min(n, left[length])
            put(length, take, sequence, capacity - room)
            free.setdefault(room - length, []).append((sequence, take))
            if n > take:
                free[room].append((sequence + take, n - take))
    return pd.DataFrame(runs, columns=["length", "first_rank", "last_rank", "sequence", "offset"])


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack ``documents``: one row per piece with its ``sequence_id`` and ``offset`` there.

    NULL and empty texts are documents of one token, ``end_id``.  Every row counts as a document of its own, repeated
    or not.  Sequences are filled from offset 0 without gaps.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    pieces = (tokenized_pieces(documents, tokenizer, capacity)
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))).checkpoint()
    # Ranks within a length: within one salt of it, after all pieces of the salts before.
    sizes = pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.expr("sum(n) OVER (PARTITION BY length ORDER BY salt) - n").alias("before")
    rank = F.expr("row_number() OVER (PARTITION BY length, salt ORDER BY doc_id, piece, start, ids_crc32) - 1")
    ranked = (pieces.withColumn("rank", rank).join(sizes.select("length", "salt", before), ["length", "salt"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    places = spark.createDataFrame(plan(histogram, capacity),
                                   "length long, first_rank long, last_rank long, sequence long, offset long")
    return (ranked.join(F.broadcast(places), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))
