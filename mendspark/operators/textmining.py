"""Complaint texts: keyword counts, near-duplicate detection and category learning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from mendspark.functions.text import words


def keyword_counts(complaint: DataFrame, top: int = 10, min_length: int = 3) -> DataFrame:
    """The ``top`` words per category (NULL as ``unassigned``) by the number of complaints using them.

    Words are counted once per complaint; ties rank by word in code-point order.  ``row_number() <= top``
    lets Spark keep only the leading rows of each category before the final sort.
    """
    per_complaint = complaint.select(
        "complaint_id", F.coalesce("category", F.lit("unassigned")).alias("category"),
        F.explode(F.array_distinct(F.filter(words("text"), lambda w: F.char_length(w) >= min_length))).alias("word"))
    counts = per_complaint.groupBy("category", "word").agg(F.count(F.lit(1)).alias("complaints"))
    rank = F.row_number().over(Window.partitionBy("category")
                               .orderBy(F.col("complaints").desc(), F.col("word").asc()))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "word", "complaints"))


def shingles(text: Column, size: int = 3) -> Column:
    """The set of runs of ``size`` consecutive lower-cased words (the whole word list when shorter).

    The runs come from ``size`` shifted slices of the word list zipped together, so the text is split
    once and each run is joined from its own zipped element (linear in the number of words).  A text
    without words gives one empty run; a NULL text gives an empty set.
    """
    w = words(text)
    runs = F.greatest(F.size(w) - size + 1, F.lit(1))
    zipped = F.arrays_zip(*[F.slice(w, k + 1, runs) for k in range(size)])
    joined = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(size)]))
    return F.coalesce(F.array_distinct(F.when(F.size(w) == 0, F.array(F.lit(""))).otherwise(joined)),
                      F.array().cast("array<string>"))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard index of two sets held as arrays."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(1.0))


def _multiply_shift_params(n_hash: int, seed: int = 20240101) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``n_hash`` multiply-shift hash functions on 64-bit keys."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n_hash, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n_hash, dtype=np.int64).astype(np.uint64)
    return a, b


def minhash_band_keys(bands: int, rows_per_band: int):
    """A pandas UDF: array of 64-bit shingle hashes -> one key per band of the MinHash signature.

    The signature is the minimum of ``bands * rows_per_band`` multiply-shift hashes over the shingles;
    each band's ``rows_per_band`` values are folded into one key.  Runs on Arrow batches with numpy.
    """
    a, b = _multiply_shift_params(bands * rows_per_band)
    fold = np.array([pow(1_000_003, i, 2**64) for i in range(rows_per_band)], dtype=np.uint64)

    @F.pandas_udf(ArrayType(LongType()))
    def band_keys(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                x = np.asarray(h, dtype=np.int64).astype(np.uint64)
                sig = (np.multiply.outer(x, a) + b).min(axis=0) if len(x) else np.zeros(len(a), np.uint64)
                keys = (sig.reshape(bands, rows_per_band) * fold).sum(axis=1)
                out.append(keys.astype(np.int64))
        return pd.Series(out)

    return band_keys


def near_duplicate_texts(df: DataFrame, id_col: str, text_col: str, group: str, threshold: float = 0.8,
                         bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Pairs of rows of the same ``group`` whose texts' shingle sets have Jaccard index >= ``threshold``.

    Shingles are kept as sorted sets of 64-bit hashes; two different shingles of one pair share a hash
    with probability about ``n^2 / 2^64``, far below any visible change in a similarity.  Rows of a
    group with the same set are collapsed to one representative (the smallest id), so copies of one
    text cost only their output pairs.  MinHash signatures of ``bands * rows_per_band`` hash functions
    over the representatives are cut into bands; two become candidates when any band key matches within
    the group.  A pair with similarity ``s`` is missed with probability ``(1 - s^r)^b`` (below 0.05 % at
    s = 0.8 with 20 bands of 5).  Every candidate is then checked with its Jaccard index over the hash
    sets, which is the ``similarity`` reported.  Each representative pair is expanded to the ids behind
    it; ids sharing one set pair with similarity 1.  Self-joins join two aliases of one DataFrame, so
    Spark computes each side once and reuses its shuffle.  Spark takes a text's hashes and band keys for
    far smaller than they are and would broadcast them, so the joins are marked as merge joins.  Only the
    signature arithmetic runs in an Arrow-batched pandas UDF.
    """
    hashes = F.array_sort(F.array_distinct(F.transform(shingles(F.col(text_col)), lambda s: F.xxhash64(s))))
    sh = (df.select(F.col(id_col).alias("_id"), F.col(group).alias("_g"), hashes.alias("_h"))
          .where(F.col("_g").isNotNull() & F.col("_id").isNotNull() & F.col("_h").isNotNull()))
    reps = sh.groupBy("_g", "_h").agg(F.min("_id").alias("_rep")).where(F.col("_rep").isNotNull())
    members = sh.join(reps.hint("merge"), ["_g", "_h"]).select("_g", "_rep", "_id")

    band_keys = minhash_band_keys(bands, rows_per_band)
    banded = reps.select("_g", "_rep", F.posexplode(band_keys(F.col("_h"))).alias("_band", "_key"))
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (a.join(b.hint("merge"), (F.col("a._g") == F.col("b._g")) & (F.col("a._band") == F.col("b._band"))
                                        & (F.col("a._key") == F.col("b._key")) & (F.col("a._rep") < F.col("b._rep")))
                  .select(F.col("a._g").alias("_g"), F.col("a._rep").alias("_r1"), F.col("b._rep").alias("_r2"))
                  .distinct())
    l, r = reps.alias("l").hint("merge"), reps.alias("r").hint("merge")
    rep_pairs = (candidates.alias("c")
                 .join(l, F.col("c._r1") == F.col("l._rep")).join(r, F.col("c._r2") == F.col("r._rep"))
                 .select(F.col("c._g").alias("_g"), F.col("c._r1").alias("_r1"), F.col("c._r2").alias("_r2"),
                         jaccard(F.col("l._h"), F.col("r._h")).cast("double").alias("similarity"))
                 .where(F.col("similarity") >= threshold))

    m1, m2 = members.alias("m1").hint("merge"), members.alias("m2").hint("merge")
    differing = (rep_pairs.alias("p")
                 .join(m1, (F.col("p._g") == F.col("m1._g")) & (F.col("p._r1") == F.col("m1._rep")))
                 .join(m2, (F.col("p._g") == F.col("m2._g")) & (F.col("p._r2") == F.col("m2._rep")))
                 .select(F.col("p._g").alias("_g"), F.col("m1._id").alias("_a"), F.col("m2._id").alias("_b"),
                         F.col("p.similarity").alias("similarity")))
    same = (m1.join(m2, (F.col("m1._g") == F.col("m2._g")) & (F.col("m1._rep") == F.col("m2._rep"))
                    & (F.col("m1._id") < F.col("m2._id")))
            .select(F.col("m1._g").alias("_g"), F.col("m1._id").alias("_a"), F.col("m2._id").alias("_b"),
                    F.lit(1.0).alias("similarity")))
    return (differing.unionByName(same)
            .select(F.least("_a", "_b").alias("left_id"), F.greatest("_a", "_b").alias("right_id"),
                    F.col("_g").alias(group), "similarity"))


def complaint_category_model(complaint: DataFrame, holdout_modulus: int = 5, num_features: int = 1 << 16):
    """Train a category classifier on labelled complaints and predict the rest.

    Features: TF-IDF of the complaint's words (hashed), plus one-hot channel and severity.  The model is
    a multinomial logistic regression trained with Spark ML on labelled complaints whose id is not
    divisible by ``holdout_modulus``; labelled complaints with such ids are held out for evaluation.
    Returns one row per unlabelled or held-out complaint with ``predicted_category`` and ``is_holdout``.
    """
    data = complaint.select(
        "complaint_id", "category", words("text").alias("words"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("severity", F.lit("unknown")).alias("severity"),
        (F.col("category").isNotNull() & (F.col("complaint_id") % holdout_modulus == 0)).alias("is_holdout"))
    train = data.where(F.col("category").isNotNull() & ~F.col("is_holdout"))
    score = data.where(F.col("category").isNull() | F.col("is_holdout"))

    label = StringIndexer(inputCol="category", outputCol="label")
    stages = [
        label,
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        StringIndexer(inputCols=["channel", "severity"], outputCols=["channel_ix", "severity_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "severity_ix"], outputCols=["channel_vec", "severity_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "channel_vec", "severity_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    # Score with the fitted feature and classifier stages only: unlabelled rows have no label to index.
    scorer = PipelineModel(stages=model.stages[1:])
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scorer.transform(score).select("complaint_id", label_of.alias("predicted_category"), "is_holdout")
