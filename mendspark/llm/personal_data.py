"""Find personal data: exact rules for common kinds, and boosted trees over high-recall candidates for the rest.

The rules in ``RULES`` take a match only if it passes a check, so they miss numbers that run into each other,
unusual spellings and credentials.  Generators propose such spans generously, overlapping rules and one another.
Gradient-boosted trees judge a candidate by its format and the words before it; they learn from the corpus itself,
where rule matches and values assigned to credential names are examples, and all other candidates are counterexamples:
a checksum or a commit's name looks like a key, but stands elsewhere.  A threshold per kind, calibrated on documents kept out of training, selects the redactions.
Values assigned to credential names are redacted whatever their format, as passwords have none to learn, except for words
that go on as a sentence.

Candidates enter training as counts per combination of features.  There are at most ``2 ** len(FEATURES)`` of these
for each kind, so the model covers the whole corpus and yet trains on a small table, and applying it is a look-up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.llm.text import let, or_empty
from mendspark.session import shared_dir

KINDS = ("email", "ip", "card", "phone", "key")
PRECISION = 0.95
BLOCK = 256
CONTEXT = 16

DIGITS = r"[^0-9]"
OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive quantifiers and starts at the edge of a run keep matching linear in long runs of letters or digits.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9.-]++",
    "card": r"(?<![0-9])[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{2,4}\)\x20?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
    "key": r"(?<![A-Za-z0-9])(?![0-9]++(?![A-Za-z]))[A-Za-z0-9]{16,}+",
}
# What every match of a kind holds; texts without it need no search.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
GENERATOR_SIGNS = {"email": "at", "card": "", "phone": ")", "key": ""}
CREDENTIAL = r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\x20\t\"']*[=:]"
CREDENTIAL_BEFORE = rf"{CREDENTIAL}[\x20\t\"']*$"
# Java bounds what a look-behind may repeat; this is enough for columns of aligned settings.  The short one comes first, as
# it rules out most places.
_ASSIGNED = r"(?<=[=:\x20\t\"'])(?<=(?:password|passwd|secret|token|api[_-]?key)[\x20\t\"']{0,32}[=:][\x20\t]{0,32}"
# What follows a comparison, and a plain word in a sentence, is no value.
_NO_VALUE = r"(?!=|[A-Za-z]++,?\x20++[A-Za-z])"
# A quoted value up to its closing quote, any other up to white space or a quote that ends a word.
CREDENTIAL_VALUE = (rf"(?i){_ASSIGNED}\")(?:[^\"\\\n]|\\.)++(?=\")|{_ASSIGNED}')(?:[^'\\\n]|\\.)++(?=')"
                    rf"|{_ASSIGNED}[\"']?){_NO_VALUE}[^\s\"']++(?:'(?=[A-Za-z0-9])[^\s\"']++)*+")
CONTACT_BEFORE = r"(?i)(?:phone|tel|fax|call|mail|contact|card)[^A-Za-z]*$"


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    doubled = F.array(*(F.lit(2 * d - 9 * (d > 4)) for d in range(10)))
    from_right = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    values = F.transform(from_right, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _is_card(match: Column) -> Column:
    return let(F.regexp_replace(match, DIGITS, ""), lambda d: F.length(d).between(16, 19) & _luhn(d))


CHECKS = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
    "card": _is_card,
    "phone": lambda match: F.length(F.regexp_replace(match, DIGITS, "")).between(8, 15),
    "key": lambda match: F.lit(False),
}
FEATURES = {
    "right_check_digit": lambda match, before: _is_card(match),
    "international": lambda match, before: match.startswith("+"),
    "brackets": lambda match, before: match.contains("("),
    "digits": lambda match, before: match.rlike("[0-9]"),
    "letters": lambda match, before: match.rlike("[A-Za-z]"),
    "long": lambda match, before: F.length(match) >= 16,
    "one_digit_only": lambda match, before: match.rlike(r"^[^0-9]*([0-9])(?:[^0-9]|\1)*$"),
    "contact_before": lambda match, before: before.rlike(CONTACT_BEFORE),
    "credential_before": lambda match, before: before.rlike(CREDENTIAL_BEFORE),
}


def _running_totals(lengths: Column) -> Column:
    """Sums of the first 1, 2, ... ``lengths``, taken in blocks so that long arrays are not copied once per element."""
    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
                         lambda b: totals(F.slice(lengths, b * BLOCK + 1, BLOCK)))
    return let(blocks, lambda own: let(totals(F.transform(own, lambda sums: F.element_at(sums, -1))), lambda before:
               F.flatten(F.transform(own, lambda sums, b: F.transform(
                   F.slice(sums, 2, BLOCK), lambda s: s + F.get(before, b))))))


def matches(text: Column, pattern: str, keep=None) -> Column:
    """Matches of ``pattern`` as array<struct<start, end, match, before>>; positions count code points.

    ``keep(match)`` drops matches.  ``before`` is the text between the match and the one before, at most its end.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def located(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        spans = let(steps, lambda s: let(_running_totals(s), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before")))))
        return F.filter(spans, lambda s: keep(s.match)) if keep else spans

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none)
               .otherwise(let(F.split(text, pattern, -1), lambda gaps: located(found, gaps))))


def _code(span: Column) -> Column:
    """The features of a candidate as bits of one integer."""
    return reduce(Column.__add__, (F.when(test(span.match, span.before), 1 << k).otherwise(0)
                                   for k, test in enumerate(FEATURES.values())))


def with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, per kind rule matches and generated candidates of ``text``, and values ``assigned`` to credentials."""
    texts = documents.select("doc_id", or_empty(F.col("text")).alias("text")).withColumn(
        "digits", F.col("text").rlike("[0-9]"))

    def found(kind: str, pattern: str, sign: str, keep=None) -> Column:
        worth = F.col("text").rlike(r"[\[(]\x20?at") if sign == "at" else F.contains("text", F.lit(sign))
        return F.when(worth if kind == "email" else F.col("digits") & worth, matches(F.col("text"), pattern, keep)
                      ).otherwise(F.array())

    def candidates(kind: str) -> Column:
        return F.transform(found(kind, GENERATORS[kind], GENERATOR_SIGNS[kind]), lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), _code(s).alias("code"),
            F.when(CHECKS[kind](s.match) | s.before.rlike(CREDENTIAL_BEFORE), 1).otherwise(0).alias("label")))

    return texts.select("doc_id", *(found(kind, rule, SIGNS[kind], CHECKS[kind]).alias(f"base_{kind}")
                                    for kind, rule in RULES.items()),
                        *(candidates(kind).alias(f"more_{kind}") for kind in GENERATORS),
                        F.when(F.col("text").rlike(CREDENTIAL), matches(F.col("text"), CREDENTIAL_VALUE)).otherwise(
                            F.array()).alias("assigned"))


def learn_redactions(found: DataFrame, precision: float = PRECISION) -> dict[str, list[int]]:
    """Per kind the feature combinations to redact, from the candidates of a corpus (see ``with_spans``).

    Without examples or without counterexamples there is nothing to learn, and no combination is selected.
    """
    examples = reduce(DataFrame.unionByName, (
        found.select(F.lit(KINDS.index(kind)).alias("kind"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("test"),
                     F.explode(f"more_{kind}").alias("s")) for kind in GENERATORS))
    counts = examples.groupBy("kind", "s.code", "s.label", "test").count().coalesce(1).checkpoint()
    bits = [((F.shiftright("code", k)) % 2).cast("double").alias(name) for k, name in enumerate(FEATURES)]
    kinds = [(F.col("kind") == k).cast("double").alias(f"is_{kind}") for k, kind in enumerate(KINDS)]
    vectors = VectorAssembler(inputCols=[*FEATURES, *(f"is_{kind}" for kind in KINDS)], outputCol="features").transform(
        counts.select("*", *bits, *kinds))
    known = vectors.where("label IS NOT NULL AND NOT test").withColumn("weight", F.col("count").cast("double"))
    if known.select("label").distinct().count() < 2:
        return {}
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=0).fit(known)
    scored = (trees.transform(vectors).withColumn("score", vector_to_array("probability")[1])
              .select("kind", "code", "label", "test", "count", "score").collect())
    redacted: dict[str, list[int]] = {}
    for k, kind in enumerate(KINDS):
        own = [row for row in scored if row["kind"] == k]
        right = wrong = 0
        threshold = None
        for score in sorted({row["score"] for row in own}, reverse=True):
            tested = [row for row in own if row["score"] == score and row["test"] and row["label"] is not None]
            right += sum(row["count"] for row in tested if row["label"] == 1)
            wrong += sum(row["count"] for row in tested if row["label"] == 0)
            if right and right >= precision * (right + wrong):
                threshold = score
        redacted[kind] = sorted({row["code"] for row in own if threshold is not None and row["score"] >= threshold})
    return redacted


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, rule matches ``base`` and all spans ``spans`` as array<struct<kind, start, end>>, in that order.

    Spans count code points from 0 and exclude their end; ``kind`` is an index into ``KINDS``.  Rule matches always
    stay; a learned span is left out where it overlaps one.  NULL and empty texts have no spans; every row is
    returned, repeated rows with equal results.
    """
    shared_dir(documents.sparkSession)
    found = with_spans(documents).checkpoint()
    redacted = learn_redactions(found)

    def spans(kind: str, column: str) -> Column:
        return F.transform(column, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s.start.alias("start"),
                                                      s.end.alias("end")))

    base = F.concat(*(spans(kind, f"base_{kind}") for kind in RULES))
    within = lambda s: F.exists("assigned", lambda a: (a.start <= s.start) & (s.end <= a.end))
    more = [spans(kind, F.filter(f"more_{kind}", lambda s: s.code.isin(redacted[kind]) & ~within(s)))
            for kind in GENERATORS if redacted.get(kind)]
    located = found.select("doc_id", base.alias("base"), F.concat(spans("key", "assigned"), *more).cast(
        "array<struct<kind:int,start:int,end:int>>").alias("more"))
    new = F.filter("more", lambda m: ~F.exists("base", lambda b: (b.start < m.end) & (m.start < b.end)))
    return located.select("doc_id", "base", F.when(F.size("more") == 0, F.col("base")).otherwise(
        F.array_sort(F.concat("base", new))).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def count(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s.kind == KINDS.index(kind))).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets, overlapping spans as one."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                 s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda done, s: F.when(s.end <= done.at, done).otherwise(F.struct(F.concat(
        done.text, text.substr(done.at + 1, F.greatest(s.start - done.at, F.lit(0))),
        F.when(s.start < done.at, "").otherwise(F.concat(F.lit("<"), F.get(names, s.kind), F.lit(">")))).alias("text"),
        s.end.alias("at")))
    return F.aggregate(ordered, start, step, lambda done: F.concat(
        done.text, text.substr(done.at + 1, F.greatest(F.length(text) - done.at, F.lit(0)))))
