"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Every run of ``GRAM_WORDS`` words is hashed; of each ``WINDOW`` consecutive hashes the smallest is kept, the
rightmost one on ties, with its position.  Any passage of at least ``GRAM_WORDS + WINDOW - 1`` words that two texts
share therefore leaves a common hash in both fingerprints, and the positions say where to look for it.

A kept gram is one bigint: 35 bits of hash above 28 bits that fall with the position.  The smallest of a window is
then the rightmost smallest hash without comparing structures.  An array of 2^28 words does not fit a Spark row, so
positions never overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendspark.llm.text import let, or_empty, unsigned_hex, word_grams, words

GRAM_WORDS = 3
WINDOW = 4
POSITION_BITS = 28
LAST_POSITION = (1 << POSITION_BITS) - 1


def winnow(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The kept grams of ``text`` as array<bigint>, in order of position; empty for a text without words."""
    def packed(gram: Column, position: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(gram, 64 - 35), POSITION_BITS) + (F.lit(LAST_POSITION) - position)

    def smallest(grams: Column) -> Column:
        windows = F.greatest(F.size(grams) - (window - 1), F.least(F.size(grams), F.lit(1)))
        return F.array_distinct(F.slice(F.transform(grams, lambda g, i: F.least(
            g, g, *(F.get(grams, i + k) for k in range(1, window)))), F.lit(1), windows))

    return let(words(F.lower(or_empty(text))), lambda w: let(word_grams(w, gram_words, packed), smallest))


def positions(fingerprint: Column) -> Column:
    """The kept grams as array<struct<hash, position>>; a position counts words from 0."""
    return F.transform(fingerprint, lambda g: F.struct(
        F.shiftright(g, POSITION_BITS).alias("hash"),
        (F.lit(LAST_POSITION) - g.bitwiseAND(F.lit(LAST_POSITION))).cast("int").alias("position")))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda g: F.shiftright(g, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two sets have in common (Dice), from 0 to 1; 1 for two empty sets."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def digest(fingerprint: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits, equal for equal fingerprints."""
    return F.concat(unsigned_hex(F.xxhash64(fingerprint)), unsigned_hex(F.xxhash64(F.lit(1), fingerprint)))


def _range_of(key: Column, ends: list[int], fanout: int = 64) -> Column:
    """How many of the sorted ``ends`` lie below ``key``, found in two short searches."""
    below = lambda values: F.size(F.filter(values, lambda end: end < key))
    return let(below(F.array(*map(F.lit, ends[fanout - 1::fanout]))), lambda block: block * fanout + below(
        F.slice(F.array(*map(F.lit, ends)), block * fanout + 1, fanout)))


def with_following(documents: DataFrame, columns: list[str], key: str = "doc_id") -> tuple[DataFrame, Window]:
    """Rows dealt into ranges of ``key`` so that each range also holds, marked ``follows``, the row after its last.

    In the returned window's order (descending keys), ``F.lead`` gives every unmarked row the next one of the whole
    table, and the first row to the last.  Range ends are keys that occur, so the first row of a range is known
    without another pass.  Rows with equal keys follow each other; NULL keys come last.
    """
    spark = documents.sparkSession
    rows = documents.select(*columns, F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("_key"))
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("ends"),
                     F.max("_key").alias("last")).first()
    ends = sorted({*(found["ends"] or []), found["last"] or 0})
    own = _range_of(F.col("_key"), ends)
    places = let(own, lambda r: F.when(
        F.get(F.array(*map(F.lit, ends)), r) == F.col("_key"),
        F.array(F.struct(r.alias("range"), F.lit(False).alias("follows")),
                F.struct(((r + 1) % len(ends)).alias("range"), F.lit(True).alias("follows"))))
        .otherwise(F.array(F.struct(r.alias("range"), F.lit(False).alias("follows")))))
    dealt = rows.select("*", F.inline(places))
    return dealt, Window.partitionBy("range").orderBy("follows", F.desc("_key"))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it whose second half comes from the next document.

    The next document is the one with the next smaller doc_id; the smallest is followed by the largest.  The last
    ``floor(n / 2)`` code points give way to the first as many of the next text, or all of it.  NULL texts count as
    empty.  Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    n_kept``.
    """
    texts = documents.select("doc_id", or_empty(F.col("text")).alias("text"))
    dealt, order = with_following(texts, ["doc_id", "text"])
    n_chars, half = F.length("text"), F.expr("length(text) div 2").cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), (n_chars - half).cast("int")),
                      or_empty(F.lead("text").over(order)).substr(F.lit(1), half))
    marked = (dealt.withColumn("edited", edited)
              .select("doc_id", "range", "follows", "_key", n_chars.cast("long").alias("n_chars"),
                      F.sha2("edited", 256).alias("edited_sha256"),
                      winnow(F.col("text")).alias("own"), winnow(F.col("edited")).alias("other"))
              .select("doc_id", "range", "follows", "_key", "n_chars", "edited_sha256",
                      digest(F.col("own")).alias("fingerprint"), digest(F.col("other")).alias("edited_fingerprint"),
                      F.size("own").alias("n_kept"), hashes(F.col("own")).alias("set"),
                      hashes(F.col("other")).alias("edited_set")))
    near = marked.withColumn("near_edited", likeness(F.col("set"), F.col("edited_set"))).drop("edited_set")
    return (near.withColumn("next_set", F.lead("set").over(order)).where("NOT follows")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                    likeness(F.col("set"), F.col("next_set")).alias("near_next"), "n_kept"))
