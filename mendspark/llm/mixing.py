"""Mix sources, languages and topics to target shares by iterative proportional fitting, then sample documents.

Token weights live in a table with one row per occurring (source, language, topic) cell.  Each round scales the
cells to the target shares of one marginal after the other until all hold.  A document's probability follows from
its cell's weight.  Cells are many fewer than documents but not bounded, and most may share a topic, so a marginal is
summed up before the shuffle and its few sums are joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendspark.functions.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from mendspark.llm.text import or_empty
from mendspark.session import shared_dir, stored

MARGINALS = ("source", "lang", "topic")
# Target shares are the present ones to this power: below 1, small sources gain and large ones give way.
FLATTEN = 0.7
KEEP_TOKENS = 0.8
MAX_ROUNDS = 20
TOLERANCE = 0.005

# A document's topic is the first whose pattern its text holds.
TOPICS = (
    ("licensing", r"[Ll]icensed? under|GNU General Public|MIT License|[Aa]ll rights reserved"),
    ("contacts", r"@[A-Za-z0-9-]+\.[A-Za-z]|\+[0-9]+ \("),
    ("configuration", r"[A-Za-z_] ?= ?[\"'][A-Za-z0-9]"),
    ("listings", r"( \| [^|\n]*){4}"),
)


def topic(text: Column) -> Column:
    """Topic of a text by the patterns above, ``general`` if none is found."""
    found = F
    for name, pattern in TOPICS:
        found = found.when(text.rlike(pattern), name)
    return found.otherwise("general")


def with_marginal(cells: DataFrame, marginal: str, value: Column, few: bool) -> DataFrame:
    """``cells`` with the aggregate ``value`` over all cells of the same ``marginal``; ``few`` values are broadcast."""
    found = cells.groupBy(F.col(marginal).alias("same")).agg(value)
    return cells.join(F.broadcast(found) if few else found, F.col(marginal).eqNullSafe(F.col("same"))).drop("same")


def _with_goals(cells: DataFrame, marginal: str, targets: DataFrame | None, flatten: float, total: int) -> tuple[DataFrame, bool]:
    """``cells`` with ``goal_<marginal>``, the tokens that all cells of the same value should have, and whether values are few.

    Values without a target share what the others leave, in proportion to their present tokens to the power ``flatten``.
    """
    present = cells.groupBy(F.col(marginal).alias("same")).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("g"))
    if targets is None:
        wanted = present.withColumn("share", F.lit(None).cast("double"))
    else:
        stated = targets.where(F.col("marginal") == marginal).groupBy("value").agg(F.sum("share").alias("share"))
        wanted = present.join(broadcast_if_small(stated), F.col("same") == F.col("value"), "left").select("same", "g", "share")
    free = F.sum(F.when(F.col("share").isNull(), F.col("g")))
    given, free_g, values = wanted.agg(F.sum("share"), free, F.count(F.lit(1))).first()
    left = max(0.0, 1 - (given or 0)) if free_g else 0.0
    share = F.coalesce("share", F.col("g") / (free_g or 1) * left) / (((given or 0) + left) or 1)
    goals = wanted.select("same", (share * total).alias(f"goal_{marginal}"))
    few = values <= BROADCAST_ROW_LIMIT
    return cells.join(F.broadcast(goals) if few else goals, F.col(marginal).eqNullSafe(F.col("same"))).drop("same"), few


def rake(cells: DataFrame, marginals=MARGINALS, flatten: float = FLATTEN, max_rounds: int = MAX_ROUNDS,
         tolerance: float = TOLERANCE, targets: DataFrame | None = None) -> DataFrame:
    """``cells`` (marginal columns and ``tokens``) with ``weight``: tokens scaled to the target marginals.

    ``targets (marginal, value, share)`` states shares of all tokens; others follow from the present ones.  The weights add
    up to the tokens.  Rounds end when no marginal is off by more than ``tolerance`` of its target, or after
    ``max_rounds``; conflicting targets then hold as nearly as the last round left them, and ``missed_targets`` names them.
    """
    shared_dir(cells.sparkSession)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted, few = cells.select(*marginals, "tokens", F.col("tokens").cast("double").alias("weight")), {}
    for m in marginals:
        fitted, few[m] = _with_goals(fitted, m, targets, flatten, total)
    fitted = stored(fitted, "mixing")
    for _ in range(max_rounds):
        off = F.lit(0.0)
        for m in marginals:
            fitted = with_marginal(fitted, m, (F.max(f"goal_{m}") / F.sum("weight")).alias(f"by_{m}"), few[m])
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"by_{m}"))
            off = F.greatest(off, F.abs(F.col(f"by_{m}") - 1))
        fitted = stored(fitted.withColumn("off", off).drop(*(f"by_{m}" for m in marginals)), "mixing")
        if (fitted.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return fitted.select(*marginals, "tokens", "weight", *(f"goal_{m}" for m in marginals))


def missed_targets(raked: DataFrame, marginals=MARGINALS, tolerance: float = TOLERANCE) -> DataFrame:
    """``(marginal, value, wanted, reached)``, in tokens, for the values whose target the weights miss by over ``tolerance``."""
    found = [raked.groupBy(F.lit(m).alias("marginal"), F.col(m).alias("value")).agg(F.max(f"goal_{m}").alias("wanted"), F.sum("weight").alias("reached"))
             for m in marginals]
    return reduce(DataFrame.unionByName, found).where(F.abs(F.col("reached") - F.col("wanted")) > tolerance * F.col("wanted"))


def _scale(cells: DataFrame, wanted: float) -> float:
    """The factor on ``weight / tokens`` whose probabilities, at most 1, keep ``wanted`` tokens in expectation."""
    low, high = 1e-3, 1e6
    for _ in range(3):
        tried = [low * (high / low) ** (i / 64) for i in range(65)]
        kept = cells.agg(*(F.sum(F.least(F.col("tokens"), F.col("weight") * s)).alias(f"s{i}")
                           for i, s in enumerate(tried))).first()
        reached = next((i for i, k in enumerate(kept) if (k or 0) >= wanted * (1 - 1e-9)), 64)
        low, high = tried[max(0, reached - 1)], tried[reached]
    return high


def sampling_probabilities(documents: DataFrame, keep_tokens: float = KEEP_TOKENS, seed: int = 0,
                           targets: DataFrame | None = None) -> DataFrame:
    """All columns of ``documents`` in the struct ``row``, with ``topic, tokens, weight, probability, kept``.

    ``targets`` are as in ``rake``.  ``tokens`` estimates a text's tokens from its bytes; NULL texts count as empty, which weigh one token.  NULL
    sources and languages are a value of their own.  Cells that would need repeated documents to reach their target
    are kept whole.  A document's draw depends on its doc_id, length and the seed only, so reruns agree and copies of
    a row fare alike.
    """
    text = or_empty(F.col("row.text"))
    marked = documents.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.source", F.lit("")).alias("source"), F.coalesce("row.lang", F.lit("")).alias("lang"),
        topic(text).alias("topic"), (F.octet_length(text) / 4 + 1).cast("long").alias("tokens"))
    cells = marked.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    fitted = rake(cells, targets=targets)
    scale = _scale(fitted, keep_tokens * (cells.agg(F.sum("tokens")).first()[0] or 0))
    chance = fitted.select(*MARGINALS, (F.col("weight") / F.col("tokens")).alias("weight"),
                           F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * scale).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.length("row.text")), 11) / float(1 << 53)
    return (marked.join(broadcast_if_small(chance), list(MARGINALS))
            .select("row", "topic", "tokens", "weight", "probability", (draw < F.col("probability")).alias("kept")))
