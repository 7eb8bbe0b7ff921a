"""Recommendations: learned from made-up users with tastes of their own, and checked by their rules."""

import random

from pyspark.sql import functions as F

from shopstream.operators import recommend
from shopstream.plans import reports


def test_own_history_beats_popularity_where_users_have_tastes(spark):
    rng = random.Random(5)
    # every user likes five of 200 products; product 0 is popular with all
    rows = []
    for user in range(120):
        likes = rng.sample(range(1, 200), 5)
        rows += [(user, f"2025-11-{day:02d} 9:00:00", 0 if rng.random() < 0.3 else rng.choice(likes), None, None) for day in range(1, 25)]
    schema = "user_id long, action_time string, click_product_id long, order_product_ids string, pay_product_ids string"
    events = recommend.product_actions(spark.createDataFrame(rows, schema)).persist()
    held = recommend.last_clicks(events)
    known = recommend.counted(events, without=held)
    popular = recommend.popularity(known)
    weight = recommend.learned_weight(known, popular, held)
    own, plain = (recommend.hit_rate(recommend.recommend(known, popular, w), held).first() for w in (weight, 1e12))
    assert weight < 100 and own["users"] == 120
    assert own["hit_rate"] > 0.9 > plain["hit_rate"] + 0.3


def test_lists_hold_the_best_of_all_candidates(spark):
    rows = [(1, "a", 5, "6", "7"), (1, "b", 5, None, None), (2, "a", 7, None, "5, ,7"), (3, "a", 8, None, None), (4, "a", -1, "5", None)]
    schema = "user_id long, action_time string, click_product_id long, order_product_ids string, pay_product_ids string"
    counts = recommend.counted(recommend.product_actions(spark.createDataFrame(rows, schema)))
    lists = recommend.recommend(counts, recommend.popularity(counts), weight=1.0, n=2)
    got = {}
    for r in lists.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.product_id)
    # product 6 was never clicked, user 4 clicked nothing, and paid products are left out
    assert got == {1: [5, 8], 2: [8], 3: [8, 5]}


def test_report_keeps_its_promises(spark, odd_dir):
    lists = reports.product_recommendations_job(spark, odd_dir).persist()
    clickers = spark.read.parquet(f"{odd_dir}/user_actions.parquet").where("click_product_id <> -1").select("user_id").distinct().count()
    users = lists.groupBy("user_id").agg(
        F.count("*").alias("n"), F.count_distinct("product_id").alias("products"), F.max("rank").alias("last"), F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("s")
    )
    assert users.where("n = 10 and products = 10 and last = 10").count() == clickers
    assert users.where(F.exists(F.sequence(F.lit(1), F.lit(9)), lambda i: F.get("s", i)["score"] > F.get("s", i - 1)["score"])).count() == 0
