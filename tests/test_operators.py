"""Small hand-made cases for the general operators."""

import pytest
from pyspark.sql import functions as F

from shopstream.functions.udfs import map_batches, mean_udaf, register_add_one
from shopstream.operators import aggregates, relational, windows
from shopstream.sources import files


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [("ines", "/tea", 120), ("omar", "/tea", 4100), ("ines", "/cups", 9999), ("lena", "/tea", 10000), ("ines", "/tea", 10500),
            ("omar", "/cups", 15000), ("ines", "/cups", 19000)]
    return spark.createDataFrame(rows, "user_name string, url string, ts_ms bigint")


def test_group_mean_and_fold(spark):
    df = spark.createDataFrame([("tea", 7), ("tea", 8), ("cup", 20), ("cup", 21), ("cup", 25), ("pot", None)], "k string, v int")
    assert {r.k: r.mean for r in aggregates.group_mean(df, "k", "v").collect()} == {"tea": 7, "cup": 22, "pot": None}
    folded = aggregates.group_fold(df.where("v is not null"), "k", "v", 0, 3).collect()
    assert {r.k: r.folded for r in folded} == {"tea": 15, "cup": 66}


def test_latest_by_key_whole_row_and_time_only(spark):
    df = spark.createDataFrame([("ines", "/tea", 40), ("ines", "/cups", 90), ("ines", "/pots", 70)], "user_name string, url string, ts bigint")
    whole = aggregates.latest_by_key(df, "user_name", ["ts"]).collect()[0]
    assert (whole.url, whole.ts) == ("/cups", 90)
    first = aggregates.latest_by_key(df, "user_name", ["ts"], whole_row=False).collect()[0]
    assert (first.url, first.ts) == ("/tea", 90)


def test_word_count(spark):
    df = spark.createDataFrame([("red tea",), ("Tea tea",), ("black  tea",), (None,)], "text string")
    assert {r.word: r.occurrences for r in aggregates.word_count(df, "text").collect()} == {"red": 1, "Tea": 1, "tea": 3, "black": 1}


def test_windows_on_click_file(spark, clicks):
    counts = windows.window_count(clicks, "user_name", "10 seconds", count_name="n").collect()
    assert sorted((r.user_name, r.n) for r in counts) == [("ines", 2), ("ines", 2), ("lena", 1), ("omar", 1), ("omar", 1)]
    top = windows.leaderboard(clicks, "user_name", 2).collect()
    assert [(r.rank, r.user_name, r.hit_count) for r in top] == [(1, "ines", 4), (2, "omar", 2)]
    growing = windows.cumulating_count(clicks.where("user_name = 'ines'"), "user_name", 5000, 10000, count_name="n").collect()
    assert sorted((r.window_end.second, r.n) for r in growing) == [(5, 1), (10, 2), (15, 1), (20, 2)]


def test_aggregates_and_shares(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    shares = {r.k: r.share for r in aggregates.share_of_total(df, "k").collect()}
    assert shares == {"a": 0.67, "b": 0.33}
    row = aggregates.global_aggregate(spark.createDataFrame([(1,), (5,)], "v int"), "v").collect()[0]
    assert (row.rows, row.sum, row.min, row.max, row.mean) == (2, 6, 1, 5, 3.0)
    assert [r.v for r in aggregates.top_k(spark.createDataFrame([(3,), (1,), (2,)], "v int"), [F.col("v").desc()], 2).collect()] == [3, 2]


def test_udfs_and_batches(spark):
    register_add_one(spark)
    spark.createDataFrame([(1,), (41,)], "age long").createOrReplaceTempView("people")
    assert [r[0] for r in spark.sql("SELECT addOne(age) FROM people ORDER BY age").collect()] == [2, 42]
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0)], "k string, v double")
    assert df.groupBy("k").agg(mean_udaf()("v").alias("m")).collect()[0].m == 2.0
    doubled = map_batches(df, lambda b: b.assign(v=b.v * 2), "k string, v double")
    assert sorted(r.v for r in doubled.collect()) == [2.0, 6.0]


def test_layout_helpers(spark):
    df = spark.range(100)
    assert relational.rebalance(df, 4).rdd.getNumPartitions() == 4
    assert sum(r.rows for r in relational.partition_profile(relational.rebalance(df, 4)).collect()) == 100
    tagged = relational.route(spark.createDataFrame([("/index",), ("/item?sku=1",), ("/x",)], "url string"),
                              [("home", F.col("url") == "/index"), ("product", F.col("url").startswith("/item"))])
    assert [r.side for r in tagged.collect()] == ["home", "product", None]


def test_text_sources(spark, tmp_path):
    # Made-up people lines with blanks after commas.
    p = tmp_path / "guests.txt"
    p.write_text("rosa, 61\nivo, 19\nmina, 35\n")
    guests = files.scan_delimited(spark, str(p), "name string, age int")
    assert [tuple(r) for r in guests.collect()] == [("rosa", 61), ("ivo", 19), ("mina", 35)]
    assert files.scan_text(spark, str(p)).count() == 3
    view = files.sql_view(guests, "guests_v", "SELECT name FROM guests_v WHERE age > 25 ORDER BY name")
    assert [r.name for r in view.collect()] == ["mina", "rosa"]
    j = tmp_path / "teas.json"
    j.write_text('{"tea": "oolong", "grams": 50}\n{"tea": "mint"}\n')
    assert [r.grams for r in files.scan_json(spark, str(j)).orderBy("tea").collect()] == [None, 50]
    assert files.inline_table(spark, [(1, "x")], "id int, name string").count() == 1


def test_cluster_settings_scale_with_input():
    from shopstream.workspace import cluster_settings

    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_the_rule_picks_the_partition(spark):
    from pyspark.sql import functions as F

    from shopstream.operators.relational import partition_by_rule

    placed = partition_by_rule(spark.range(40), 4, F.col("id") + 1).select("id", F.spark_partition_id().alias("at"))
    assert all(r["at"] == (r["id"] + 1) % 4 for r in placed.collect())


def test_earlier_results_of_a_report_stay_readable(spark):
    from shopstream.plans.common import write_report

    first = write_report(spark.range(3), "readable", "r1")
    write_report(spark.range(5), "readable", "r1")
    assert first.count() == 3
