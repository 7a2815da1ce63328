"""Model metrics as distributed aggregations.

ROC AUC is computed in its rank-sum form (the probability that a random event row
scores higher than a random non-event row, ties counting one half).  Rows are first
reduced to one row per distinct score with class counts, so a score shared by many
rows costs one row; running class counts over the score order come from
:func:`slotbreak.ml.order.prefix_sums`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.ml.order import prefix_sums


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def class_pair_auc(df: DataFrame, score: str, label: str, classes: Sequence[str],
                   groups: Sequence[str] = ()) -> DataFrame:
    """Per group and ordered pair (i, j) of classes: P(score of an i row > score of a j row), ties 1/2.

    Output columns: groups, class_i, class_j, n_i, n_j, auc (NULL when a class has no rows).
    Rows with a missing or infinite score are left out.
    """
    groups = list(groups)
    rows = df.where(_finite(F.col(score)))
    cnt = {c: f"_c{k}" for k, c in enumerate(classes)}
    counts = rows.groupBy(*groups, score).agg(
        *[F.sum(F.when(F.col(label) == c, 1).otherwise(0)).cast("double").alias(v) for c, v in cnt.items()])
    ps = prefix_sums(counts, [score], list(cnt.values()), group_cols=groups)
    aggs = [F.sum(v).alias(f"_n{v}") for v in cnt.values()]
    for ci, cj in ((a, b) for a in classes for b in classes if a != b):
        vi, vj = cnt[ci], cnt[cj]
        aggs.append(F.sum(F.col(vi) * (F.col(f"cum_{vj}") + 0.5 * F.col(vj))).alias(f"_s{vi}{vj}"))
    tot = ps.groupBy(*groups).agg(*aggs) if groups else ps.agg(*aggs)
    pairs = []
    for ci, cj in ((a, b) for a in classes for b in classes if a != b):
        vi, vj = cnt[ci], cnt[cj]
        ni, nj = F.coalesce(F.col(f"_n{vi}"), F.lit(0.0)), F.coalesce(F.col(f"_n{vj}"), F.lit(0.0))
        pairs.append(F.struct(
            F.lit(ci).alias("class_i"), F.lit(cj).alias("class_j"),
            ni.cast("bigint").alias("n_i"), nj.cast("bigint").alias("n_j"),
            F.when((ni > 0) & (nj > 0), F.col(f"_s{vi}{vj}") / (ni * nj)).alias("auc")))
    return tot.select(*groups, F.inline(F.array(*pairs)))


def binary_auc(df: DataFrame, score: str, label: str, event: str, groups: Sequence[str] = ()) -> DataFrame:
    """ROC AUC of ``score`` for ``label == event`` against every other non-NULL label, per group.

    Output: groups, n_event, n_other, auc.
    """
    two = df.where(F.col(label).isNotNull()).withColumn(
        "_cls", F.when(F.col(label) == event, "e").otherwise("o"))
    pairs = class_pair_auc(two, score, "_cls", ["e", "o"], groups).where(F.col("class_i") == "e")
    return pairs.select(*groups, F.col("n_i").alias("n_event"), F.col("n_j").alias("n_other"), "auc")


def hand_till_auc(df: DataFrame, label: str, prob_cols: dict[str, str], groups: Sequence[str] = ()) -> DataFrame:
    """Multiclass AUC of Hand and Till: mean over class pairs of (A(i|j) + A(j|i)) / 2, where
    A(i|j) compares the probability of class i between rows of class i and rows of class j.

    ``prob_cols`` maps class name to its probability column.  Pairs with an absent class are skipped.
    """
    groups = list(groups)
    classes = list(prob_cols)
    long = df.select(*groups, label, *[F.col(c).alias(f"_p_{k}") for k, c in enumerate(prob_cols.values())])
    long = long.unpivot([*groups, label], [f"_p_{k}" for k in range(len(classes))], "_score_of", "_score")
    names = {f"_p_{k}": c for k, c in enumerate(classes)}
    long = long.withColumn("_score_of", F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("_score_of")])
    a = class_pair_auc(long, "_score", label, classes, groups + ["_score_of"])
    a = a.where(F.col("_score_of") == F.col("class_i"))
    a1 = a.select(*groups, F.least("class_i", "class_j").alias("_a"), F.greatest("class_i", "class_j").alias("_b"),
                  "auc", "n_i", "n_j")
    per_pair = a1.groupBy(*groups, "_a", "_b").agg(
        F.avg("auc").alias("_pair"), F.min(F.least("n_i", "n_j")).alias("_nmin"))
    per_pair = per_pair.where(F.col("_nmin") > 0)
    out = per_pair.groupBy(*groups).agg(F.avg("_pair").alias("auc"), F.count("*").alias("n_pairs")) if groups \
        else per_pair.agg(F.avg("_pair").alias("auc"), F.count("*").alias("n_pairs"))
    return out


def regression_metrics(df: DataFrame, truth: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    """rmse, rsq (squared Pearson correlation, not 1 - SSE/SST) and mae per group."""
    e = F.col(prediction) - F.col(truth)
    # Squared correlation from moments; NULL (not an error) when either side is constant.
    cov = F.covar_pop(truth, prediction)
    rsq = F.try_divide(cov * cov, F.var_pop(truth) * F.var_pop(prediction))
    aggs = [F.sqrt(F.avg(e * e)).alias("rmse"), rsq.alias("rsq"),
            F.avg(F.abs(e)).alias("mae"), F.count("*").alias("n")]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)


def feature_auc(features: DataFrame, numeric: Sequence[str], label: str, classes: Sequence[str]) -> DataFrame:
    """Per numeric feature and ordered class pair: AUC of the feature alone."""
    long = features.select(label, *[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
        [label], list(numeric), "feature", "value")
    return class_pair_auc(long, "value", label, list(classes), ["feature"])
