"""Churn-risk model: features, stratified split, gradient-boosted trees, evaluation, scores.

All data steps are distributed: medians, the split and the ROC/AUC use global orders
through :mod:`revlens.operators.ranking` rather than a single-partition window or a
collect. Training uses Spark ML's ``GBTClassifier``.

The scores follow the documented flow, which is descriptive rather than a forecast:
features are imputed before the split, are not cut off at the churn date, and the
training rows are scored too.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import ordered_index, prefix_before

NUMERIC_FEATURES = (
    "seats", "is_trial", "total_subs", "current_mrr", "total_usage", "total_errors",
    "features_used", "tickets", "avg_csat", "avg_resolution_hrs", "escalations",
)
CATEGORICAL_FEATURES = ("plan_tier", "industry", "referral_source", "country")


# ---------------------------------------------------------------- features


def column_medians(df: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """One row per column name: its exact median over non-NULL values (mean of the two middle ones).

    Values are counted per (column, value) with a partial aggregation, then a distributed
    prefix sum over (column, value) order locates the middle positions.
    """
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    counts = long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = prefix_before(counts, ["name", "value"], "c", "before")
    per_name = counts.groupBy("name").agg(F.sum("c").alias("n"))
    # One row per column name: a window over at most len(cols) rows.
    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    start = per_name.select("name", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("name_start"))
    j = cum.join(F.broadcast(start), "name")
    pos_lo = F.floor((F.col("n") + 1) / 2)
    pos_hi = F.floor(F.col("n") / 2) + 1
    within = F.col("before") - F.col("name_start")
    at_lo = (within < pos_lo) & (within + F.col("c") >= pos_lo)
    at_hi = (within < pos_hi) & (within + F.col("c") >= pos_hi)
    return j.groupBy("name").agg(
        ((F.max(F.when(at_lo, F.col("value"))) + F.max(F.when(at_hi, F.col("value")))) / 2).alias("median")
    )


def impute_medians(account_features: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """``account_id`` and the numeric facts as doubles, NULLs replaced by the column median (0 if none)."""
    med = column_medians(account_features, cols)
    wide = med.groupBy().pivot("name", list(cols)).agg(F.first("median"))
    out = account_features.crossJoin(F.broadcast(wide.select([F.col(c).alias(f"_m_{c}") for c in cols])))
    return out.select(
        "account_id",
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in cols],
    )


def category_levels(account_features: DataFrame, cols=CATEGORICAL_FEATURES) -> list[tuple[str, str]]:
    """The one-hot levels: every distinct non-NULL value of each column except the least in byte order.

    The list names the model's features, so it is brought to the driver once. Rows carry only
    their own values, however many levels there are.
    """
    long = account_features.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    rows = long.distinct().collect()
    by_col: dict[str, list[str]] = {}
    for r in rows:
        by_col.setdefault(r["col"], []).append(r["value"])
    levels = []
    for c in cols:
        values = sorted(by_col.get(c, []), key=lambda v: v.encode("utf-8"))
        levels += [(c, v) for v in values[1:]]
    return levels


def feature_frame(account_features: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """Account columns, among them the categories, and imputed numeric facts."""
    imputed = impute_medians(account_features, cols)
    base = account_features.select(
        "account_id", "account_name", "plan_tier", "industry", "referral_source", "country", "current_mrr", "churn_flag"
    ).withColumnRenamed("current_mrr", "_current_mrr")
    return base.join(imputed, "account_id")


def feature_names(levels: list[tuple[str, str]], cols=NUMERIC_FEATURES) -> list[str]:
    """Display names of the features, in model order: numerics, then ``column_value`` per level."""
    return list(cols) + [f"{c}_{v}" for c, v in levels]


def encode_categories(account_features: DataFrame) -> DataFrame:
    """The feature matrix in long form: one (account_id, feature, value) row per account and feature."""
    levels = category_levels(account_features)
    listed = json.dumps([{"col": c, "value": v, "feature": n} for (c, v), n in zip(levels, feature_names(levels, ()), strict=True)])
    known = F.from_json(F.lit(listed), "array<struct<col:string,value:string,feature:string>>")
    mine = F.create_map(*[e for c in CATEGORICAL_FEATURES for e in (F.lit(c), F.col(c))])
    same = lambda level: F.coalesce(mine[level["col"]] == level["value"], F.lit(False)).cast("double")
    onehot = F.transform(known, lambda level: F.struct(level["feature"].alias("feature"), same(level).alias("value")))
    numbers = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMERIC_FEATURES])
    return feature_frame(account_features).select("account_id", F.inline(F.concat(numbers, onehot)))


# ---------------------------------------------------------------- split


def stratified_split(accounts: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Label = churn flag (NULL as 0); exactly ``round_half_up(test_size * n)`` of each class to test.

    The chosen accounts are those with the smallest ``xxhash64(seed, account_id)`` in
    their class, so the split depends only on seed and id, never on row order.
    """
    lab = accounts.select("account_id", F.coalesce(F.col("churn_flag"), F.lit(0)).cast("int").alias("label"))
    keyed = lab.withColumn("_h", F.xxhash64(F.lit(seed), F.col("account_id")))
    indexed = ordered_index(keyed, ["label", "_h", "account_id"], "_idx")
    sizes = lab.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    starts = prefix_before(sizes, ["label"], "_n", "_start")  # one row per class
    frac = F.lit(str(test_size)).cast("decimal(20,10)")
    k = F.floor(F.col("_n").cast("decimal(38,10)") * frac + F.lit(0.5))
    j = indexed.join(F.broadcast(starts), "label")
    return j.select("account_id", "label", ((F.col("_idx") - F.col("_start")) <= k).alias("is_test"))


# ---------------------------------------------------------------- model


@dataclass
class ChurnModel:
    model: GBTClassificationModel
    encoder: PipelineModel
    names: list[str]

    def score(self, features: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.transform(features)).withColumn(
            "churn_probability", vector_to_array(F.col("probability"))[1]
        )


def _encoder(features: DataFrame, levels: list[tuple[str, str]]) -> PipelineModel:
    """Sparse one-hot vectors after the numeric facts; NULL and a column's least value have no entry."""
    by_col = {c: [v for col, v in levels if col == c] for c in CATEGORICAL_FEATURES}
    by_col = {c: values for c, values in by_col.items() if values}
    inputs = list(NUMERIC_FEATURES)
    stages = []
    if by_col:
        places, vectors = [f"_{c}_place" for c in by_col], [f"_{c}_levels" for c in by_col]
        stages = [
            *[
                StringIndexerModel.from_labels(values, inputCol=c, outputCol=f"_{c}_place", handleInvalid="keep")
                for c, values in by_col.items()
            ],
            OneHotEncoder(inputCols=places, outputCols=vectors),
        ]
        inputs += vectors
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages).fit(features)


def train_churn_model(
    train: DataFrame,
    levels: list[tuple[str, str]],
    max_iter: int = 100,
    max_depth: int = 3,
    step_size: float = 0.1,
    seed: int = 42,
) -> ChurnModel | None:
    """Fit gradient-boosted trees on the training rows (``label`` column); None with a single class."""
    classes = train.select("label").distinct().count()
    if classes < 2:
        return None
    names = feature_names(levels)
    encoder = _encoder(train, levels)
    data = encoder.transform(train).select("features", F.col("label").cast("double").alias("label"))
    data = data.persist()
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed
    )
    model = gbt.fit(data)
    data.unpersist()
    return ChurnModel(model, encoder, names)


def score_accounts(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Churn probability for every account, training rows included."""
    return model.score(features).select(
        "account_id", "account_name", "plan_tier", "industry",
        F.col("_current_mrr").alias("current_mrr"), "churn_flag", "churn_probability",
    )


def risk_tiers(scores: DataFrame) -> DataFrame:
    """'Low' for p <= 0.33, 'Medium' for p <= 0.66, else 'High' (right-closed bins)."""
    p = F.col("churn_probability")
    return scores.withColumn("risk_tier", F.when(p <= 0.33, "Low").when(p <= 0.66, "Medium").otherwise("High"))


def mrr_at_risk(scores: DataFrame) -> DataFrame:
    """``current_mrr * p`` for unchurned accounts (flag 0), else 0; largest first."""
    risk = F.when(F.col("churn_flag") == 0, F.coalesce(F.col("current_mrr"), F.lit(0)).cast("double") * F.col("churn_probability"))
    return scores.withColumn("mrr_at_risk", F.coalesce(risk, F.lit(0.0))).orderBy(
        F.col("mrr_at_risk").desc(), F.col("account_id")
    )


def mrr_at_risk_total(scored: DataFrame) -> DataFrame:
    """The grand total of MRR at risk, one row."""
    return scored.agg(F.sum("mrr_at_risk").alias("mrr_at_risk_total"))


# ---------------------------------------------------------------- evaluation


_SHIFT = 10**18  # more than any number of rows


def _score_counts(test_scores: DataFrame) -> DataFrame:
    return test_scores.groupBy(F.col("churn_probability").alias("p")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def roc_curve(test_scores: DataFrame) -> DataFrame:
    """Per distinct probability t: share of negatives and of positives scoring at least t."""
    # Both counts in one number per score, so that one sort gives both sums of what lies below.
    counts = _score_counts(test_scores).withColumn("both", F.col("pos").cast("decimal(38,0)") * _SHIFT + F.col("neg"))
    below = prefix_before(counts, ["p"], "both", "both_lt").withColumns(
        {"pos_lt": F.expr(f"both_lt div {_SHIFT}"), "neg_lt": F.expr(f"CAST(both_lt % {_SHIFT} AS BIGINT)")}
    )
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    j = below.crossJoin(F.broadcast(totals))  # one-row totals
    return j.select(
        F.col("p").alias("threshold"),
        F.when(F.col("n_neg") > 0, (F.col("n_neg") - F.col("neg_lt")) / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, (F.col("n_pos") - F.col("pos_lt")) / F.col("n_pos")).alias("tpr"),
    )


def model_auc(test_scores: DataFrame) -> DataFrame:
    """Share of (positive, negative) test pairs ranked correctly, ties counting one half; NULL without both classes."""
    counts = _score_counts(test_scores)
    below = prefix_before(counts, ["p"], "neg", "neg_lt")
    agg = below.agg(
        F.sum(F.col("pos") * (F.col("neg_lt") + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(F.when(both, F.col("wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def model_summary(model: ChurnModel, auc: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` features by importance, then a ``TEST_AUC`` row."""
    spark = auc.sparkSession
    imp = model.model.featureImportances.toArray().tolist()
    ranked = sorted(zip(model.names, imp), key=lambda t: (-t[1], t[0]))[:top]
    head = spark.createDataFrame([(n, float(v)) for n, v in ranked], "feature string, importance double")
    return head.unionByName(auc.select(F.lit("TEST_AUC").alias("feature"), F.col("auc").alias("importance")))
