"""Link records of two customer lists: the probability that two are one customer, from name, phone and address together.

Follows Fellegi and Sunter, "A Theory for Record Linkage" (1969).  Each pair of records agrees, nearly agrees or differs in
each field.  How much that says is learned without known links, by expectation maximization over the counts of these
patterns among all pairs.  Only pairs that share a phone or, within a company, nearly a name are looked at one by one; all
others differ and are counted by subtraction.  So two records with nothing but an address in common are never linked.
"""

from __future__ import annotations

import itertools
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.functions.joins import broadcast_if_small
from mendspark.functions.text import match_name
from mendspark.operators.matching import deletion_keys
from mendspark.session import stored

FIELDS = ("name", "phone", "address")
DIFFERS, NEAR, EQUAL, MISSING = 0, 1, 2, 3
# A record with this many candidates that agree alike can be none of them with an even chance.
COMMON = 50
ROUNDS = 500

Pattern = tuple[int, int, int]


def _prepared(records: DataFrame, key: str) -> DataFrame:
    """``(id, company_id, name, phone, address)`` in comparable form, and the hashes under which candidates meet."""
    phone = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    clean = records.select(F.col(key).alias("id"), "company_id", match_name("name").alias("name"), phone.alias("phone"), match_name("address").alias("address"))
    by_name = F.when(F.col("name").isNotNull() & F.col("company_id").isNotNull(),
                     F.transform(deletion_keys(F.col("name"), 1), lambda part: F.xxhash64("company_id", part)))
    by_phone = F.when(F.col("phone").isNotNull(), F.array(F.xxhash64("phone", F.lit("phone"))))
    return clean.withColumn("meets", F.array_distinct(F.concat(*(F.coalesce(keys, F.array().cast("array<bigint>")) for keys in (by_name, by_phone)))))


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct ``(l, r)`` id pairs that meet.  Under a common hash they must also agree in another field."""
    def exploded(records: DataFrame, name: str) -> DataFrame:
        return records.select(F.col("id").alias(name), "phone", "address", F.explode("meets").alias("meet"))

    a, b = exploded(left, "l"), exploded(right, "r")
    common = broadcast_if_small(stored(b.groupBy("meet").count().where(F.col("count") > COMMON), "linkage_common").select("meet"))

    def also_by(rows: DataFrame, name: str) -> DataFrame:
        fields = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ("phone", "address")))
        return rows.join(common, "meet", "left_semi").select(name, "meet", F.inline(fields)).where("value IS NOT NULL")

    rare = b.join(common, "meet", "left_anti").select("r", "meet")
    return (a.select("l", "meet").join(rare, "meet").select("l", "r")
            .unionByName(also_by(a, "l").join(also_by(b, "r"), ["meet", "field", "value"]).select("l", "r")).distinct())


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = F.levenshtein(a, b, 1) >= 0 if field == "name" else F.lit(False)
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERS)


def _counts_of_all_pairs(left: DataFrame, right: DataFrame, compared: DataFrame) -> dict[Pattern, int]:
    """How many pairs of a left and a right record show each pattern, also among those not compared."""
    present = [F.col(f).isNotNull().alias(f) for f in FIELDS]
    sides = [side.groupBy(*present).count().collect() for side in (left, right)]
    counts = {tuple(row[f] for f in FIELDS): row["count"] for row in compared.groupBy(*FIELDS).count().collect()}
    known = dict(counts)
    for a, b in itertools.product(*sides):
        nothing = tuple(DIFFERS if a[f] and b[f] else MISSING for f in FIELDS)
        counts[nothing] = counts.get(nothing, 0) + a["count"] * b["count"]
    for pattern, n in known.items():
        counts[tuple(MISSING if level == MISSING else DIFFERS for level in pattern)] -= n
    # Equal addresses are common among strangers too.
    addresses = [side.where("address IS NOT NULL").groupBy("address").agg(F.count("*").alias(name)) for side, name in ((left, "n"), (right, "m"))]
    equal = addresses[0].join(addresses[1], "address").agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0
    strangers = min(max(0, equal - sum(n for pattern, n in known.items() if pattern[2] == EQUAL)), counts.get((DIFFERS,) * 3, 0))
    if strangers:
        counts[DIFFERS, DIFFERS, DIFFERS] -= strangers
        counts[DIFFERS, DIFFERS, EQUAL] = counts.get((DIFFERS, DIFFERS, EQUAL), 0) + strangers
    return {pattern: n for pattern, n in counts.items() if n > 0}


def link_odds(counts: dict[Pattern, int], expected_links: float) -> dict[Pattern, float]:
    """Odds that a pair of each pattern is one customer, by expectation maximization from counts alone.

    A missing field says nothing.  ``expected_links`` is a first guess of how many pairs are one customer.
    """
    patterns, n = np.array(list(counts)), np.array(list(counts.values()), float)
    share = expected_links / n.sum()
    linked = np.tile([0.1, 0.45, 0.45, 1.0], (len(FIELDS), 1))
    chance = np.tile([0.98, 0.01, 0.01, 1.0], (len(FIELDS), 1))
    fields = np.arange(len(FIELDS))
    for _ in range(ROUNDS):
        odds = share / (1 - share) * (linked / chance)[fields, patterns].prod(axis=1)
        weight = odds / (1 + odds)
        share = (n * weight).sum() / n.sum()
        for levels, of in ((linked, n * weight), (chance, n * (1 - weight))):
            for field in fields:
                # Half a pair more of each kind keeps a level never seen from being impossible.
                seen = np.bincount(patterns[:, field], of, 4)[:MISSING] + 0.5
                levels[field, :MISSING] = seen / seen.sum()
    ratio = linked / chance
    return {levels: share / (1 - share) * prod(float(ratio[f, level]) for f, level in enumerate(levels))
            for levels in itertools.product(range(4), repeat=len(FIELDS))}


def link_customers(delivered: DataFrame, master: DataFrame, delivered_id: str = "delivered_id") -> DataFrame:
    """``(delivered_id, customer_id, match_probability)`` for every delivered record.

    Both lists have ``company_id``, ``name``, ``phone`` and ``address``; ids are not compared.  A record's candidates and the
    chance that it has none share one probability, and the likeliest candidate is linked if it is more likely than not.
    Of equally likely candidates none is linked.  Records without any field that agrees stay unlinked.
    """
    left, right = stored(_prepared(delivered, delivered_id), "linkage_left"), stored(_prepared(master, "customer_id"), "linkage_right")
    pairs = _candidates(left, right)
    compared = stored(pairs.join(left.alias("a"), F.col("l") == F.col("a.id")).join(right.alias("b"), F.col("r") == F.col("b.id"))
                      .select("l", "r", *(_level(f).alias(f) for f in FIELDS)), "linkage_compared")
    counts = _counts_of_all_pairs(left, right, compared)
    odds = link_odds(counts, left.count() / 2) if counts else {}
    table = F.array(*(F.lit(odds.get(levels, 0.0)) for levels in itertools.product(range(4), repeat=len(FIELDS))))
    place = F.col("name") * 16 + F.col("phone") * 4 + F.col("address")
    rated = compared.select("l", "r", F.get(table, place.cast("int")).alias("odds"))
    best = (rated.groupBy("l").agg(F.sum("odds").alias("all"), F.max(F.struct("odds", (-F.col("r")).alias("order"), "r")).alias("best"))
            .select(F.col("l").alias("id"), F.col("best.r").alias("customer_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("match_probability"))
            .where("match_probability > 0.5"))
    return left.select("id").join(best, "id", "left").select(F.col("id").alias(delivered_id), "customer_id", "match_probability")
