"""Forecast which current customers churn next, learned from the past and tested on later months."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc_ops
from ..operators import panel, risk
from .batch import output_root
from .tables import DomainTables

TEST_MONTHS = 12
NUMBERS = ("tenure_months", "active_mrr", "usage_3m", "errors_3m", "tickets_3m", "seats", "usage_share", "error_rate")
CATEGORIES = ("plan_tier", "industry", "referral_source", "country")
PLACES = 256
# Training rows of one task, so that its share of the data doesn't grow with the history.
TASK_ROWS = 500_000
RESULT = (
    "account_id string, snapshot_month date, active_mrr decimal(22,2), churned int, churn_probability double, expected_loss double"
)


def _panel(t: DomainTables, as_of) -> DataFrame:
    t.materialize("accounts", "subscriptions")
    today = acc_ops.as_of_column(as_of, t.accounts, t.subscriptions)
    return panel.churn_training_panel(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events, today
    )


def churn_training_panel(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly history of every live account, and whether it churned in the following three months."""
    return _panel(DomainTables.open(spark, source_dir), as_of)


def _for_training(known: DataFrame) -> DataFrame:
    """The rows in tasks of bounded size and in a fixed order, so that a repeated run learns the same."""
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, -(-known.count() // TASK_ROWS))
    place = ("account_id", "snapshot_month")
    return known.repartition(tasks, *place).sortWithinPartitions(*place)


def _pipeline(trees: int, depth: int) -> Pipeline:
    places, rates = [f"{c}_place" for c in CATEGORIES], [f"{c}_rate" for c in CATEGORIES]
    hashed = ", ".join(f"CAST(pmod(xxhash64({c}), {PLACES}) AS DOUBLE) AS {c}_place" for c in CATEGORIES)
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {hashed} FROM __THIS__"),
            TargetEncoder(inputCols=places, outputCols=rates, labelCol="label", targetType="binary", smoothing=100.0, handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMBERS, *rates], outputCol="features"),
            GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, subsamplingRate=0.7, seed=42),
        ]
    )


def churn_forecast_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of=None, trees: int = 30, depth: int = 4
) -> DataFrame:
    """Churn probability of every account in each of the last twelve months and the current one.

    The model learns from months whose outcome was known before the first of these, so where the
    outcome is known by now they test it, and where it isn't they are the forecast. Categories are
    hashed, so a new country or any number of them needs no other model, and each counts as the churn
    rate of its training rows: one number, where a column for each value would fill memory. Writes the ``panel``, the
    ``model``, its ``test_auc`` and the ``forecast`` to the output folder and returns the forecast;
    without two outcomes to learn from, there is only the panel, and no rows are returned.
    """
    out = output_root(spark, "churn_forecast", output_dir, source_dir)
    t = DomainTables.open(spark, source_dir)
    _panel(t, as_of).write.mode("overwrite").parquet(os.path.join(out, "panel"))
    history = spark.read.parquet(os.path.join(out, "panel"))
    today = acc_ops.as_of_column(as_of, t.accounts, t.subscriptions)
    first_test = F.add_months(F.trunc(today, "month"), -TEST_MONTHS)
    facts = history.join(t.accounts.select("account_id", "seats", *CATEGORIES), "account_id").withColumns(
        {
            "active_mrr_exact": F.col("active_mrr"),
            "usage_share": F.try_divide(F.col("usage_3m").cast("double"), F.col("active_mrr").cast("double")),
            "error_rate": F.try_divide(F.col("errors_3m").cast("double"), F.col("usage_3m").cast("double")),
        }
    )
    facts = facts.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMBERS})
    known = facts.where(F.add_months("snapshot_month", panel.WINDOW_MONTHS) <= first_test)
    known = known.withColumn("label", F.col("churned").cast("double"))
    if known.select("label").distinct().count() < 2:
        return spark.createDataFrame([], RESULT)
    model = _pipeline(trees, depth).fit(_for_training(known))
    model.write().overwrite().save(os.path.join(out, "model"))
    chance = vector_to_array(F.col("probability"))[1]
    scored = model.transform(facts.where(F.col("snapshot_month") >= first_test)).select(
        "account_id",
        "snapshot_month",
        F.col("active_mrr_exact").alias("active_mrr"),
        "churned",
        chance.alias("churn_probability"),
        (F.col("active_mrr_exact").cast("double") * chance).alias("expected_loss"),
    )
    scored.write.mode("overwrite").parquet(os.path.join(out, "forecast"))
    forecast = spark.read.parquet(os.path.join(out, "forecast"))
    tested = forecast.where("churned IS NOT NULL").withColumnRenamed("churned", "label")
    risk.model_auc(tested).write.mode("overwrite").json(os.path.join(out, "test_auc"))
    return forecast
