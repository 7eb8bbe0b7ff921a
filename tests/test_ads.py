import pytest
from pyspark.sql import DataFrame

from shopstream.plans import ads
from shopstream.streaming.ad_monitor import AdMonitorStores
from shopstream.streaming.store import BatchStore
from tests.compare import assert_same, duck

CASES = [
    (ads.ad_click_parse, ads.AD_CLICK_PARSE_SQL),
    (ads.ad_user_daily_clicks, ads.AD_USER_DAILY_CLICKS_SQL),
    (ads.ad_blacklist, ads.AD_BLACKLIST_SQL),
    (ads.unlisted_user_clicks, ads.UNLISTED_USER_CLICKS_SQL),
    (ads.ad_city_daily_stats, ads.AD_CITY_DAILY_STATS_SQL),
    (ads.ad_province_top3, ads.AD_PROVINCE_TOP_THREE_SQL),
    (ads.ad_click_trend, ads.AD_CLICK_TREND_SQL),
    (ads.user_daily_clicks_table, ads.AD_USER_DAILY_CLICKS_SQL),
    (ads.blacklist_table, ads.AD_BLACKLIST_SQL),
    (ads.city_daily_stats_table, ads.AD_CITY_DAILY_STATS_SQL),
    (ads.province_top_table, ads.AD_PROVINCE_TOP_THREE_SQL),
    (ads.click_trend_table, ads.AD_CLICK_TREND_SQL),
    (ads.offset_audit, ads.OFFSET_AUDIT_SQL),
    (ads.offset_audit_stream, ads.OFFSET_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_ad_reports_match_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), duck(base), sql)


def test_monitor_stream_matches_batch_counts(spark, sf_mid):
    got = ads.ad_click_monitor_job(spark, sf_mid)
    con = duck(sf_mid)
    # One micro-batch: nobody is listed before it, so every click is kept.
    assert_same(got, con, ads.AD_USER_DAILY_CLICKS_SQL)


def test_monitor_stores_match_batch_reports(spark, sf_mid):
    from shopstream.sources.tables import stream_table
    from shopstream.streaming.ad_monitor import run_ad_monitor
    from shopstream.workspace import job_folder

    stores = run_ad_monitor(spark, stream_table(spark, sf_mid, "ad_click_feed"), job_folder(spark, "monitor_test"))
    con = duck(sf_mid)
    assert_same(stores.city_totals(), con, ads.AD_CITY_DAILY_STATS_SQL)
    assert_same(stores.province_ranks(), con, ads.AD_PROVINCE_TOP_THREE_SQL)
    assert_same(stores.minute_trend(60), con, ads.AD_CLICK_TREND_SQL)
    assert_same(stores.blacklist().select("user_id", "first_date"), con, ads.AD_BLACKLIST_SQL)


def test_clean_clicks_keeps_crossing_batch(spark):
    from pyspark.sql import functions as F

    from shopstream.operators.ads import clean_clicks_by_batch

    rows = [("2025-11-01", 1, 7, b) for b in [0] * 15 + [1] * 10 + [2] * 5] + [("2025-11-01", 2, 7, 2)] * 20
    df = spark.createDataFrame(rows, "date string, user_id bigint, ad_id bigint, batch_id bigint")
    got = {r.user_id: (r.click_count, r.listed_batch) for r in clean_clicks_by_batch(df).collect()}
    assert got == {1: (25, 1), 2: (20, None)}
    assert df.where(F.col("user_id") == 1).count() == 30


def test_stored_tables_add_new_files_once(spark, tmp_path):
    """Made-up clicks in two files; the second repeats a click and brings late ones."""
    ms = 1_762_000_000_000  # 2025-11-01 12:26:40 UTC
    day = 86_400_000
    first = [f"{ms + i} north oslo 1 {7 if i < 15 else 8}" for i in range(20)]
    second = [first[0]] + [f"{ms + 100 + i} north bergen 1 7" for i in range(6)] + [f"{ms - day + i} south rome 1 9" for i in range(21)]
    path = f"{tmp_path}/ad_click_feed.parquet"

    def add(values: list[str]) -> None:
        rows = [("clicks", 0, i, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        df.selectExpr("*", "timestamp_millis(offset) AS timestamp").coalesce(1).write.mode("append").parquet(path)

    def read(table) -> list[tuple]:
        return sorted(tuple(r) for r in table(spark, str(tmp_path), run_id=tmp_path.name).collect())

    add(first)
    assert read(ads.user_daily_clicks_table) == [("2025-11-01", 1, 7, 15), ("2025-11-01", 1, 8, 5)]
    assert read(ads.blacklist_table) == []
    assert read(ads.province_top_table) == [("2025-11-01", "north", 1, 7, 15), ("2025-11-01", "north", 2, 8, 5)]
    add(second)
    for _ in range(2):  # a run without new files changes nothing
        assert read(ads.user_daily_clicks_table) == [("2025-10-31", 1, 9, 21), ("2025-11-01", 1, 7, 21), ("2025-11-01", 1, 8, 5)]
        assert read(ads.blacklist_table) == [(1, "2025-10-31")]
        assert read(ads.province_top_table) == [
            ("2025-10-31", "south", 1, 9, 21), ("2025-11-01", "north", 1, 7, 21), ("2025-11-01", "north", 2, 8, 5)
        ]


def test_new_clicks_come_once_without_their_messages(spark, tmp_path):
    """Made-up messages: a repeated one, one delivered again later, and three that are no clicks."""
    ms = 1_762_000_000_000
    click, other = f"{ms} north oslo 1 7", f"{ms + 1} north oslo 1 7"
    stores = AdMonitorStores(spark, str(tmp_path))

    def new(batch_id: int, *values: str | None) -> DataFrame:
        rows = [("clicks", 0, i, v) for i, v in enumerate(values)]
        records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        return stores.new_clicks(records.selectExpr("*", "timestamp_millis(offset) AS timestamp"), batch_id)

    first = new(0, click, click, None, "", "north oslo")
    assert first.columns == ["event_time", "province", "city", "user_id", "ad_id", "date"]  # the text is the widest column
    assert first.count() == 1
    assert [new(1, click, other).count() for _ in range(2)] == [1, 1]  # a replayed batch gives the same clicks


def test_a_batch_does_not_read_back_its_own_counts(spark, tmp_path, monkeypatch):
    """Made-up clicks of one user in two files; the counts pass the blacklist's limit with the second."""
    ms = 1_762_000_000_000
    path, bounds, log = f"{tmp_path}/ad_click_feed.parquet", [], BatchStore.log

    def recorded(store: BatchStore, before: int | None = None, where=None) -> DataFrame:
        if store.path.endswith("_clicks") or store.path.endswith("_stats"):
            bounds.append(before)
        return log(store, before, where)

    monkeypatch.setattr(BatchStore, "log", recorded)
    for batch in range(2):
        rows = [("clicks", 0, i, f"{ms + 100 * batch + i} north oslo 1 7") for i in range(15)]
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        df.selectExpr("*", "timestamp_millis(offset) AS timestamp").coalesce(1).write.mode("append").parquet(path)
        found = ads.blacklist_table(spark, str(tmp_path), run_id=tmp_path.name).collect()
        assert [tuple(r) for r in found] == [(1, "2025-11-01")] * batch
    assert bounds == [0, 0, 1, 1]  # each batch reads the daily and the city counts of earlier ones only
