"""Model steps: split sizes, AUC against brute force, ROC ends, tiers and risk."""

import itertools
import random

from pyspark.sql import functions as F

from revlens.operators import risk


def test_stratified_split_sizes_and_stability(spark):
    data = [(f"acc{i:03d}", 1 if i % 3 == 0 else (None if i % 17 == 0 else 0)) for i in range(203)]
    df = spark.createDataFrame(data, "account_id string, churn_flag tinyint")
    a = {r.account_id: (r.label, r.is_test) for r in risk.stratified_split(df).collect()}
    b = {r.account_id: (r.label, r.is_test) for r in risk.stratified_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    for label in (0, 1):
        n = sum(1 for v in a.values() if v[0] == label)
        assert sum(1 for v in a.values() if v == (label, True)) == int(n * 0.25 + 0.5)


def test_auc_and_roc_against_brute_force(spark):
    random.seed(11)
    data = [(i % 2 if i % 5 else 1, round(random.random(), 1)) for i in range(120)]
    df = spark.createDataFrame(data, "label int, churn_probability double")
    pos = [p for lab, p in data if lab == 1]
    neg = [p for lab, p in data if lab == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert abs(risk.model_auc(df).collect()[0].auc - wins / (len(pos) * len(neg))) < 1e-12
    roc = sorted((r.threshold, r.fpr, r.tpr) for r in risk.roc_curve(df).collect())
    assert roc[0][1:] == (1.0, 1.0)
    pts = [(0.0, 0.0)] + [(f, t) for _, f, t in reversed(roc)]
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert abs(area - wins / (len(pos) * len(neg))) < 1e-12


def test_tiers_and_mrr_at_risk(spark):
    df = spark.createDataFrame(
        [("a", 0.33, 0, "100.00"), ("b", 0.34, 0, "10.00"), ("c", 0.9, 1, "50.00"), ("d", 0.7, None, "5.00")],
        "account_id string, churn_probability double, churn_flag tinyint, current_mrr string",
    ).withColumn("current_mrr", F.col("current_mrr").cast("decimal(22,2)"))
    got = {r.account_id: (r.risk_tier, r.mrr_at_risk) for r in risk.mrr_at_risk(risk.risk_tiers(df)).collect()}
    assert got == {"a": ("Low", 33.0), "b": ("Medium", 3.4000000000000004), "c": ("High", 0.0), "d": ("High", 0.0)}


def test_medians(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 5.0), (4.0, None)], "x double, y double")
    got = {r.name: r.median for r in risk.column_medians(df, ("x", "y")).collect()}
    assert got == {"x": 2.5, "y": 5.0}


def test_any_number_of_category_levels(spark):
    """More countries than rows could carry as columns; made-up names, one of them differing only in case."""
    facts = [f"CAST(id % {n} AS DOUBLE) AS {c}" for n, c in enumerate(risk.NUMERIC_FEATURES, 2)]
    accounts = spark.range(12_000).selectExpr(
        "concat('A', id) AS account_id", "'n' AS account_name", "IF(id % 2 = 0, 'Pro', 'pro') AS plan_tier",
        "IF(id % 3 = 0, NULL, 'x') AS industry", "'web' AS referral_source", "concat('C', id) AS country",
        "CAST(id % 2 AS TINYINT) AS churn_flag", *facts,
    )
    levels = risk.category_levels(accounts)
    assert len(levels) == 12_000 and ("plan_tier", "pro") in levels
    data = risk.feature_frame(accounts).withColumn("label", F.col("churn_flag"))
    model = risk.train_churn_model(data, levels, max_iter=1)
    assert model.model.numFeatures == len(model.names) == len(risk.NUMERIC_FEATURES) + 12_000
    wrong = model.score(data).where((F.col("churn_probability") > 0.5).cast("int") != F.col("label"))
    assert wrong.count() == 0
    some = risk.encode_categories(accounts.where("account_id IN ('A1', 'A2', 'A3')"))
    got = {(r.account_id, r.feature): r.value for r in some.collect()}
    assert len(got) == 3 * (len(risk.NUMERIC_FEATURES) + 3)
    assert [got[a, "plan_tier_pro"] for a in ("A1", "A2", "A3")] == [1.0, 0.0, 1.0] and got["A2", "country_C2"] == 1.0
