"""How likely each user is to pay within a week, learned from what users did before they paid.

At a given day a user is described by what they did in the last week, two weeks, four weeks and so on.  Spans
of fixed length mean the same on every day, so what is learned on one day holds on a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
SPANS = (7, 14, 28, 56, 112)
KINDS = {"actions": "true", "clicks": "click_product_id <> -1", "orders": "order_product_ids is not null", "pays": "pay_product_ids is not null"}


def user_days(actions: DataFrame) -> DataFrame:
    """Actions of each kind per user and day; ``day`` is null for dates that do not parse."""
    day = F.try_to_date("date", "yyyy-MM-dd").alias("day")
    return actions.groupBy("user_id", day).agg(*[F.count_if(F.expr(c)).alias(k) for k, c in KINDS.items()])


def spans_within(first: dt.date, at: dt.date) -> list[int]:
    """The spans that the log covers whole on the day ``at``; at least the shortest."""
    return [s for s in SPANS if s <= (at - first).days + 1] or [SPANS[0]]


def examples(days: DataFrame, at: dt.date, spans: list[int]) -> DataFrame:
    """One row per user: what they did up to ``at`` (logarithms of counts), and ``paid``: 1 if they paid in the week after.

    Users with nothing up to that day have zeros.
    """
    age = F.date_diff(F.lit(at), "day")
    features = [
        F.log1p(F.coalesce(F.sum(F.when(age.between(0, span - 1), F.col(k))), F.lit(0))).alias(f"{k}_{span}") for span in spans for k in KINDS
    ]
    paid = F.coalesce(F.max(F.when(age.between(-WEEK, -1) & (F.col("pays") > 0), 1.0)), F.lit(0.0))
    return days.groupBy("user_id").agg(*features, paid.alias("paid"))


def learn(rows: DataFrame) -> PipelineModel:
    """A logistic model of ``paid``; its mean score over ``rows`` is the share of users who paid."""
    columns = [c for c in rows.columns if c not in ("user_id", "paid")]
    model = LogisticRegression(featuresCol="features", labelCol="paid", regParam=1e-3)
    return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), model]).fit(rows)


def scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``user_id``, the ``score`` from 0 to 1, and ``paid``."""
    # From the weights: a fresh model also holds its training summary and with it the session, which Spark
    # cannot send to tasks once anything in the session was observed.
    assembler, fitted = model.stages
    margin = F.lit(fitted.intercept)
    for column, weight in zip(assembler.getInputCols(), fitted.coefficients.toArray().tolist()):
        margin = margin + F.col(column) * weight
    return rows.select("user_id", (1 / (1 + F.exp(-margin))).alias("score"), "paid")


def agreement(scored: DataFrame) -> DataFrame:
    """Users, mean score and share who paid per tenth of the scores, with the area under the ROC curve of all."""
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="paid").evaluate(scored)
    tenth = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int").alias("tenth")
    table = scored.groupBy(tenth).agg(F.count("*").alias("users"), F.avg("score").alias("mean_score"), F.avg("paid").alias("paid_share"))
    return table.withColumn("area_under_roc", F.lit(area))
