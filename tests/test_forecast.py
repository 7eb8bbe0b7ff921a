"""Payment forecasts: learned from made-up users with habits, and checked on the action log."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shopstream.operators import forecast
from shopstream.plans import reports


def test_habits_are_learned(spark):
    # every fourth of 200 made-up users pays each third day, the others only click
    days = spark.range(200).withColumnRenamed("id", "user_id").crossJoin(spark.range(28).withColumnRenamed("id", "d"))
    pays = (F.col("user_id") % 4 == 0) & (F.col("d") % 3 == 0)
    actions = days.select(
        "user_id", F.date_format(F.date_add(F.lit(dt.date(2025, 11, 1)), F.col("d").cast("int")), "yyyy-MM-dd").alias("date"),
        F.when(pays, -1).otherwise(5).alias("click_product_id"), F.lit(None).cast("string").alias("order_product_ids"), F.when(pays, "5").alias("pay_product_ids"),
    )
    by_day = forecast.user_days(actions).persist()
    end = dt.date(2025, 11, 28)
    known = forecast.examples(by_day, end - dt.timedelta(7), [7, 14])
    scored = forecast.scores(forecast.learn(known), forecast.examples(by_day, end, [7, 14]))
    mean = {r.buyer: r.score for r in scored.groupBy((F.col("user_id") % 4 == 0).alias("buyer")).agg(F.avg("score").alias("score")).collect()}
    assert mean[True] > 0.9 and mean[False] < 0.1


def test_later_days_do_not_predict(spark):
    rows = [(1, dt.date(2025, 11, 8), 3, 1, 0, 1), (1, dt.date(2025, 11, 9), 9, 9, 9, 9), (2, None, 1, 0, 0, 1), (3, dt.date(2025, 11, 1), 1, 0, 0, 1)]
    days = spark.createDataFrame(rows, "user_id long, day date, actions long, clicks long, orders long, pays long")
    got = forecast.examples(days, dt.date(2025, 11, 8), [7]).orderBy("user_id").select(F.expm1("actions_7"), "paid").collect()
    assert [(round(r[0]), r.paid) for r in got] == [(3, 1.0), (0, 0.0), (0, 0.0)]


def test_scores_come_after_something_was_observed(spark):
    spark.range(3).observe(Observation("seen"), F.count("*").alias("rows")).collect()
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 4.0, 1.0), (4, 5.0, 1.0)], "user_id long, actions_7 double, paid double")
    got = {r.user_id: r.score for r in forecast.scores(forecast.learn(rows), rows).collect()}
    assert 0 <= got[1] < got[2] < 0.5 < got[3] < got[4] <= 1
    nobody = rows.withColumn("paid", F.lit(0.0))
    assert [r.score for r in forecast.scores(forecast.learn(nobody), nobody).collect()] == [0.0] * 4


def test_every_user_has_a_score_near_the_share_of_buyers(spark, sf_mid):
    actions = spark.read.parquet(f"{sf_mid}/user_actions.parquet")
    scored = reports.purchase_forecast_job(spark, sf_mid).persist()
    users = actions.select("user_id").distinct().count()
    assert scored.where("score between 0 and 1").select("user_id").distinct().count() == scored.count() == users
    first = actions.agg(F.date_format(F.date_sub(F.max(F.to_date("date")), 6), "yyyy-MM-dd")).first()[0]
    buyers = actions.where((F.col("date") >= first) & F.col("pay_product_ids").isNotNull()).select("user_id").distinct().count()
    assert abs(scored.agg(F.avg("score")).first()[0] - buyers / users) < 0.1
