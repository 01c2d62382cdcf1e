"""Drop lines whose template recurs across documents, found with a log-template tree.

Lines are parsed to a fixed depth like log messages (He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree", 2017): by token count, then by their leading tokens.  Below that, a template keeps a line's constant tokens and
leaves fields open: tokens with a digit, and any third of the positions after the leading tokens.  A line has one template
per third, so two lines that differ only there meet in it.

Whether a template that recurs is a copy depends on how much it says.  Words count, not symbols or fields:

* a run of lines with ``RUN_WORDS`` words or more doesn't recur by chance in a corpus of any size, so two documents are
  enough.  A passage of short lines goes as a whole, but the last lines of two different functions stay;
* a shorter line alone goes if it is a habit of the corpus: each word it lacks doubles the share of documents it must
  be in.

Templates are hashes, so finding those that recur is a grouped minimum, combined before the shuffle however common a line
is.  Tasks work through texts in blocks, in time proportional to their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.llm.grouping import join_per_key
from mendspark.llm.text import let, or_empty
from mendspark.session import stored

LEADING_TOKENS = 2
RUN_WORDS = 10
LEAST_ALONE = 10  # documents that share a short line, in however small a corpus
BLOCK_BYTES = 1 << 20

SPACE = re.compile(rb"[\t-\r ]")
_BYTE = np.arange(256)
_SPACES, _DIGITS = np.isin(_BYTE, list(b" \t\n\v\f\r")), np.isin(_BYTE, list(b"0123456789"))
_SYMBOLS = np.isin(_BYTE, list(b"#$%&*+/;<=>@[\\]^_`{|}~0123456789"))
_LETTERS = np.isin(_BYTE, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (_BYTE >= 128)
_IDEOGRAPHS = (_BYTE >= 0xE3) & (_BYTE <= 0xED)  # first bytes of characters that are written without spaces
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, _ODD))
_RUN = np.uint64(0xD1342543DE82EF95)
_RUN_INVERSE = np.uint64(pow(int(_RUN), -1, 1 << 64))
_FIELD = np.uint64(0xF1E1D)

KEYS = "template long, doc long, part short, start int, stop int, words short, first int"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _ODD
    return values ^ values >> np.uint64(29)


def _tokens(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Per token of ``text``: its line, hash, whether it has a digit, and how many words it counts for, in blocks."""
    at, line = 0, 0
    while at < len(text):
        end = SPACE.search(text, min(at + BLOCK_BYTES, len(text)))
        letters = np.frombuffer(text, np.uint8, (end.end() if end else len(text)) - at, at)
        at += len(letters)
        inside = ~_SPACES[letters]
        start = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        lines = line + np.cumsum(letters == 10)
        line = int(lines[-1])
        if len(start):
            place = np.arange(len(letters)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(letters)]))
            spelled = np.add.reduceat((letters * inside).astype(np.uint64) * _POWERS[place % 64], start)
            plain = (np.add.reduceat(_LETTERS[letters], start, dtype=int) > 1) & ~np.logical_or.reduceat(_SYMBOLS[letters], start)
            yield (lines[start], _mixed(spelled), np.logical_or.reduceat(_DIGITS[letters], start),
                   plain + np.add.reduceat(_IDEOGRAPHS[letters], start, dtype=int) // 2)


def _lines(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per third that may be a field: the numbers of the lines with tokens, their templates and the words these keep."""
    parts = list(_tokens(text))
    if not parts:
        return
    line, token, number, words = (np.concatenate(column) for column in zip(*parts))
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    size = np.diff(np.r_[first, len(line)])
    position = np.arange(len(line)) - np.repeat(first, size)
    number &= np.repeat(3 * np.add.reduceat(number, first, dtype=int) <= size, size)  # a line of numbers is no template
    for third in range(3):
        field = number | (position >= LEADING_TOKENS) & (position % 3 == third)
        placed = _mixed(np.where(field, _FIELD, token) + position.astype(np.uint64) * _RUN)
        yield line[first], _mixed(np.add.reduceat(placed, first) + size.astype(np.uint64)), np.add.reduceat(words * ~field, first)


def text_keys(texts: list[str]) -> pd.DataFrame:
    """What may recur in ``texts``: ``text``, ``template``, lines from ``start`` to before ``stop``, and ``words``, which is 0
    for long runs.  ``first`` is 1 at the first of equal short lines of a text and 0 at others."""
    raw = [text.encode() for text in texts]
    first_line = np.cumsum([0, *(text.count(b"\n") + 1 for text in raw)])
    found = []
    for line, template, words in _lines(b"\n".join(raw)):
        text = np.searchsorted(first_line, line, "right") - 1
        total, power = np.r_[0, np.cumsum(words)], np.cumprod(np.full(len(line), _RUN))
        so_far = np.r_[np.uint64(0), np.cumsum(template * power)]
        each = np.arange(len(line))
        # The shortest runs with enough words that begin, and that end, with each line.
        starts = np.r_[each, np.searchsorted(total, total[1:] - RUN_WORDS, "right") - 1]
        stops = np.r_[np.searchsorted(total, total[:-1] + RUN_WORDS), each + 1]
        whole = (starts >= 0) & (stops <= len(line))
        starts, stops = starts[whole], stops[whole]
        inside = text[starts] == text[stops - 1]
        starts, stops = starts[inside], stops[inside]
        unshift = np.cumprod(np.r_[np.uint64(1), np.full(len(line), _RUN_INVERSE)])
        runs = _mixed((so_far[stops] - so_far[starts]) * unshift[starts])
        alone = np.flatnonzero((words > 1) & (words < RUN_WORDS))
        starts, stops = np.r_[starts, alone], np.r_[stops, alone + 1]
        found.append(pd.DataFrame({
            "text": text[starts], "template": np.r_[runs, ~template[alone]].view(np.int64), "start": line[starts] - first_line[text[starts]],
            "stop": line[stops - 1] + 1 - first_line[text[starts]], "words": np.r_[np.zeros(len(runs), int), words[alone]]}))
    if not found:
        return pd.DataFrame({name: pd.Series(dtype="int64") for name in ("text", "template", "start", "stop", "words", "first")})
    rows = pd.concat(found).drop_duplicates(["text", "template", "start", "stop"])
    return rows.assign(first=(~rows.duplicated(["text", "template"])).astype(int))


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = batch["text"].str.len().cumsum() // BLOCK_BYTES
        for _, rows in batch.groupby(size.to_numpy(), sort=False):
            found = text_keys(rows["text"].tolist())
            yield found.assign(doc=rows["doc"].to_numpy()[found["text"]], part=rows["part"].to_numpy()[found["text"]]).drop(columns="text")


def _identity() -> list[Column]:
    """``doc`` orders documents; rows without a doc_id come first and are told apart by their texts, as are repeated ids."""
    text_hash = F.xxhash64(or_empty(F.col("text")))
    unnamed = text_hash.bitwiseOR(F.lit(-(1 << 63)))
    return [F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), F.pmod(text_hash, F.lit(1 << 15)).cast("short").alias("part")]


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``(doc, part, dropped)``: which lines to drop, as one flag per line, for each document that has any.

    The document with the smallest doc_id keeps its lines, so that a passage copied into many documents survives once.
    Lines that repeat only inside one document stay.
    """
    rows = documents.select(*_identity(), or_empty(F.col("text")).alias("text"))
    keys = stored(rows.mapInPandas(_keys, KEYS), "line_templates")
    habit = documents.count() * F.pow(F.lit(2.0), -F.col("words"))
    recurring = (keys.groupBy("template").agg(F.sum("first").alias("n"), F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
                                              F.max("words").alias("words"))
                 .where((F.col("first_doc") != F.col("last_doc")) & ((F.col("words") == 0) | (F.col("n") >= F.greatest(F.lit(LEAST_ALONE), habit))))
                 .select("template", "n", "first_doc"))
    ranges = (join_per_key(keys.select("template", "doc", "part", "start", "stop"), stored(recurring, "line_templates_recurring"), "template", "n")
              .where("doc > first_doc").groupBy("doc", "part").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")))

    @F.pandas_udf("array<boolean>")
    def flags(starts: pd.Series, stops: pd.Series) -> pd.Series:
        def one(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            change = np.zeros(stop.max() + 1, int)
            np.add.at(change, start, 1)
            np.subtract.at(change, stop, 1)
            return np.cumsum(change) > 0

        return pd.Series([one(*pair) for pair in zip(starts, stops)])

    return ranges.select("doc", "part", flags("ranges.start", "ranges.stop").alias("dropped"))


def drop_recurring_lines(documents: DataFrame, count_as: str | None = None) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``; ``count_as`` names a further column that counts them.

    Every row stays, also if no line of it does; its text is then empty.  NULL texts and blank lines stay as they are.
    """
    rows = documents.select(F.struct("*").alias("row"), *_identity())
    all_lines = F.split(F.col("row.text"), "\n")
    left = F.filter(all_lines, lambda line, i: ~(F.coalesce(F.get("dropped", i), F.lit(False)) & line.rlike("\\S")))
    cut = rows.join(recurring_lines(documents), ["doc", "part"], "left").select(
        "row", F.when(F.col("dropped").isNull(), F.struct(F.col("row.text").alias("text"), F.lit(0).alias("n_dropped")))
        .otherwise(let(left, lambda kept: F.struct(F.array_join(kept, "\n").alias("text"),
                                                   (F.size(all_lines) - F.size(kept)).alias("n_dropped")))).alias("cut"))
    counted = [F.col("cut.n_dropped").alias(count_as)] if count_as else []
    return cut.select(*(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns), *counted)
