"""Rule-based text quality: one table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.llm.text import let, or_empty, word_grams, words

# The most common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is was for on that with as by at from this are be it "
    "de la le et les des en un une du que est pour dans "
    "der die und den von zu das mit sich auf für ist dem nicht ein eine als auch "
    "el los las y del se por con una su para es al lo"
).split()


def _repeated_words(w: Column) -> Column:
    """Words inside three-word runs that occur twice or more, the first occurrence included."""
    def inside(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        again = lambda s: F.transform(F.filter(s, lambda x, k: (x.g == F.get(s, k - 1).g) | (x.g == F.get(s, k + 1).g)),
                                      lambda x: x.i)
        covered = lambda at: F.size(F.array_distinct(F.flatten(F.array(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            let(let(ordered, again), covered))

    return F.when(F.size(w) < 3, 0).otherwise(let(word_grams(w, 3), inside))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


COUNTS = {
    "n_words": lambda text, w: F.size(w),
    "word_chars": lambda text, w: F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
    "n_symbols": lambda text, w: F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
    "n_dup_lines": lambda text, w: _repeated_lines(text),
    "n_repeat_words": lambda text, w: _repeated_words(w),
    "n_stop_words": lambda text, w: F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))),
    "n_shouted": lambda text, w: F.regexp_count(text, F.lit("!!")),
    "n_lines": lambda text, w: F.size(F.split(text, "\n")),
}

# The rules: what is measured, of what, and the bounds between which a text passes.
BASE_RULES = (
    ("n_words", None, 50, None),
    ("n_repeat_words", "n_words", None, 0.5),
)
RULES = (
    ("word_chars", "n_words", 2, 15),
    ("n_symbols", "n_words", None, 0.1),
    ("n_shouted", "n_words", None, 0.1),
    ("n_stop_words", "n_words", 0.05, None),
    ("n_dup_lines", "n_lines", None, 0.3),
)


def _passes(rules) -> Column:
    """All rules of a table as one condition; shares are compared without dividing, so no text divides by zero."""
    def bounds(measure, of, low, high):
        share = F.lit(1) if of is None else F.col(of)
        return ([F.col(measure) >= low * share] if low is not None else []) + (
            [F.col(measure) <= high * share] if high is not None else [])

    return reduce(Column.__and__, (b for rule in rules for b in bounds(*rule)))


def assess(documents: DataFrame, rules=RULES, base_rules=BASE_RULES) -> DataFrame:
    """Per document the counts of its text, ``base_failed`` and ``kept``; NULL texts count as empty.

    Counts cover the whole text.  A text is kept if it passes the base rules and all others.
    """
    text = or_empty(F.col("text"))
    counted = documents.select("doc_id", let(text, lambda t: let(words(t), lambda w: F.struct(
        *(count(t, w).cast("long").alias(name) for name, count in COUNTS.items())))).alias("c"))
    return (counted.select("doc_id", "c.*").withColumn("base_failed", ~_passes(base_rules))
            .withColumn("kept", ~F.col("base_failed") & _passes(rules)))
