"""Stored reports against SQL on whole tables and rows worked out by hand."""

import pytest

from shopstream.operators import ads, audit, journeys
from shopstream.plans import reports
from tests.compare import assert_same, duck, rows_of_spark

REPORTS = [
    (reports.dimension_history_job, reports.DIMENSION_HISTORY_SQL),
    (reports.ad_conversion_job, reports.AD_CONVERSION_SQL),
    (reports.bought_together_job, reports.BOUGHT_TOGETHER_SQL),
    (reports.device_retention_job, reports.DEVICE_RETENTION_SQL),
    (reports.daily_area_report_job, reports.DAILY_AREA_REPORT_SQL),
    (reports.customer_value_job, reports.CUSTOMER_VALUE_SQL),
    (reports.search_report_job, reports.SEARCH_REPORT_SQL),
    (reports.action_audit_job, reports.ACTION_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_equals_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def test_versions_follow_changed_ids_and_repeated_changes(spark):
    changes = [
        ("s.d.t", "CREATE", None, {"id": "1", "n": "a"}, 1, 1000),
        ("s.d.t", "update", {"id": "1"}, {"id": "2", "n": "b"}, 2, 2000),
        ("s.d.t", "update", {"id": "1"}, {"id": "2", "n": "b"}, 2, 2000),
        ("s.d.t", "CREATE", None, {"id": "2", "n": "b"}, 3, 3000),
        ("s.d.t", "DELETE", {"id": "9"}, None, 4, 4000),
        ("s.d.u", "DELETE", {"id": "2"}, None, 5, 5000),
        ("s.d.t", "READ", None, {"id": None, "n": "c"}, 6, 6000),
    ]
    schema = "topic string, op string, before map<string,string>, after map<string,string>, seq long, ts_ms long"
    versions = journeys.row_versions(spark.createDataFrame(changes, schema))
    got = versions.selectExpr("id", "image['n']", "from_seq", "to_seq", "unix_millis(valid_to)").orderBy("from_seq")
    assert [tuple(r) for r in got.collect()] == [("1", "a", 1, 2, 2000), ("2", "b", 2, 3, 3000), ("2", "b", 3, None, None)]


def test_payments_go_to_the_last_click_of_a_day(spark):
    hour = journeys.HOUR_MS
    clicks = spark.createDataFrame([(1, 7, hour), (1, 5, hour), (1, 9, 30 * hour), (2, 4, 0)], "user_id long, ad_id long, click_ms long")
    at = [(1, hour - 1), (1, hour), (1, 25 * hour), (1, 25 * hour + 1), (1, 30 * hour), (2, 24 * hour), (3, 5)]
    found = journeys.latest_click_before(spark.createDataFrame(at, "user_id long, pay_ms long"), clicks)
    want = [(1, hour - 1, None), (1, hour, 5), (1, 25 * hour, 5), (1, 25 * hour + 1, None), (1, 30 * hour, 9), (2, 24 * hour, 4), (3, 5, None)]
    assert rows_of_spark(found.select("user_id", "pay_ms", "ad_id")) == sorted(want)


def test_large_baskets_give_every_pair(spark):
    basket = ",".join(map(str, range(30)))
    actions = spark.createDataFrame([("v", basket), ("v", "3, x,,4"), ("w", "3,4"), ("x", None)], "session_id string, pay_product_ids string")
    pairs = {(r.product_a, r.product_b): (r.pair_visits, r.lift) for r in journeys.bought_together(actions, block=4).collect()}
    assert len(pairs) == 30 * 29 // 2
    assert pairs[3, 4] == (2, 1.0) and pairs[1, 2] == (1, 2.0)


def test_equal_values_get_equal_scores(spark):
    buyers = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 2, 2, 3, 4, 5, 5, 9])], "id long, orders long")
    got = journeys.score_from_rank(buyers, {"orders": "score"}, parts=3).orderBy("id").collect()
    assert [r.score for r in got] == [1, 1, 1, 2, 2, 3, 4, 4, 4, 5]


ACTIONS = "date string, user_id long, session_id string, action_time string, search_keyword string, click_category_id long, click_product_id long, "
ACTIONS += "order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, city_id long"


def action(user, visit, time, keyword=None, click=-1, order=None, pay=None, city=1):
    return ("2025-11-01", user, visit, f"2025-11-01 {time}", keyword, click, click, order, order, pay, pay, city)


def test_actions_count_for_a_search_from_its_second_on(spark):
    rows = [
        action(1, "a", "9:00:00", click=4), action(1, "a", "9:00:01", " Lamp "), action(1, "a", "9:00:01", order="4"), action(1, "a", "9:00:02", "lamp"),
        action(2, "b", "9:00:05", "LAMP"), action(2, "b", "10:00:00", pay="4"), action(2, "b", "9:00:06", "  "), action(2, None, "9:00:00", "lamp"),
    ]
    actions = spark.createDataFrame(rows, ACTIONS).selectExpr("*", "to_timestamp(action_time, 'yyyy-MM-dd H:mm:ss') as ts")
    assert [tuple(r) for r in journeys.search_follow_ups(actions).collect()] == [("lamp", 4, 2, 0, 1, 1, 0.5)]


def test_audit_names_every_failing_row(spark):
    good = action(1, "a", "9:00:00", "lamp")
    rows = [good, good, good, action(2, "b", "9:00", click=7), action(1, "b", "9:00:00", click=3, order="3"), action(None, "c", "9:00:00", city=None)]
    actions = spark.createDataFrame(rows, ACTIONS)
    known = {check: spark.createDataFrame([(1,), (3,), (3,)], "id long") for check in audit.KNOWN_IDS}
    failed = audit.failures(actions, audit.failing_ids(actions, known)).persist()
    got = {(r.check_name, r.session_id, r.user_id): r.failed_rows for r in failed.collect()}
    assert got == {
        ("repeated_row", "a", 1): 2, ("bad_time", "b", 2): 1, ("unknown_user", "b", 2): 1, ("unknown_product", "b", 2): 1, ("mixed_visit", "b", 2): 1,
        ("mixed_visit", "b", 1): 1, ("mixed_kind", "b", 1): 1, ("unknown_user", "c", None): 1, ("unknown_city", "c", None): 1, ("mixed_kind", "c", None): 1,
    }
    report = {r.check_name: (r.checked_rows, r.failed_rows) for r in audit.audit_report(actions, failed).collect()}
    assert report["unknown_product"] == (2, 1) and report["repeated_row"] == (6, 2)
    assert audit.audit_report(actions.limit(0), failed.limit(0)).where("checked_rows = 0 and failed_rows = 0").count() == len(audit.CHECKS)


def test_reach_is_close_and_clicks_are_exact(spark, sf_mid):
    want = {r[:3]: r[3:] for r in duck(sf_mid).execute(reports.AD_REACH_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.ad_reach_job(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) <= max(1, 0.05 * want[k][1]) for k in want)


def test_reach_of_many_users_with_days_added_later(spark):
    # 60,000 users a day, half of them new each day
    day = lambda d: spark.range(d * 30_000, d * 30_000 + 60_000).selectExpr("1L as ad_id", f"'2025-11-0{d}' as date", "id as user_id")
    days = ads.reach_days(day(1).union(day(2))).union(ads.reach_days(day(3)))
    got = {(r.from_date[-1], r.to_date[-1]): (r.clicks, r.reach) for r in ads.span_reach(days).collect()}
    assert len(got) == 6
    for (first, last), (clicks, reach) in got.items():
        span = int(last) - int(first)
        assert clicks == 60_000 * (span + 1) and abs(reach / (60_000 + 30_000 * span) - 1) < 0.05
