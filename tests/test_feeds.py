import pytest

from shopstream.operators import cdc
from shopstream.plans import activity, changes, orders
from tests.compare import assert_same, duck

CASES = [
    (activity.app_log_parse, activity.APP_LOG_PARSE_SQL),
    (activity.daily_first_seen, activity.DAILY_FIRST_SEEN_SQL),
    (activity.daily_active_devices_job, activity.DAILY_FIRST_SEEN_SQL),
    (activity.dau_total, activity.DAU_TOTAL_SQL),
    (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    (activity.log_collector_job, activity.LOG_COLLECTOR_SQL),
    (orders.order_feed_job, orders.ORDER_FEED_SQL),
    (orders.order_amount_stats, orders.ORDER_AMOUNT_STATS_SQL),
    (orders.order_document_purge, orders.ORDER_DOCUMENT_PURGE_SQL),
    (orders.order_documents_scan, orders.ORDER_DOCUMENTS_SCAN_SQL),
    (changes.change_capture_job, changes.CHANGE_CAPTURE_SQL),
    (changes.cdc_retract_rows, changes.CDC_RETRACT_ROWS_SQL),
    (changes.cdc_apply, changes.CDC_APPLY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_feed_reports_match_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), duck(base), sql)


def test_insert_messages_camel_case(spark):
    rows = [
        ("src.db.brand", "CREATE", None, {"id": "1", "tm_name": "A", "logo_url": None}, 1, 0),
        ("src.db.brand", "create", None, {"id": "2", "tm_name": "B", "a_b_c": "x"}, 2, 0),
        ("src.db.brand", "READ", None, {"id": "3"}, 3, 0),
        ("src.db.user_account", "CREATE", None, {"id": "4", "login_name": "z"}, 4, 0),
    ]
    df = spark.createDataFrame(rows, "topic string, op string, before map<string,string>, after map<string,string>, seq bigint, ts_ms bigint")
    got = {r.seq: dict(r.fields) for r in cdc.insert_messages(df, "brand").collect()}
    assert got == {1: {"id": "1", "tmName": "A", "logoUrl": None}, 2: {"id": "2", "tmName": "B", "aBC": "x"}}


def test_apply_moves_a_changed_key(spark):
    rows = [
        ("s.d.brand", "CREATE", None, {"id": "1", "tm_name": "A"}, 1),
        ("s.d.brand", "UPDATE", {"id": "1", "tm_name": "A"}, {"id": "9", "tm_name": "A2"}, 2),
        ("s.d.brand", "DELETE", {"id": "5"}, None, 3),
        ("s.d.brand", "CREATE", None, {"id": "2", "tm_name": "B"}, 5),
        ("s.d.brand", "DELETE", {"id": "2"}, None, 4),
        ("s.d.brand", "UPDATE", {"id": "9"}, {"id": "9", "tm_name": "A3"}, 6),
    ]
    df = spark.createDataFrame(rows, "topic string, op string, before map<string,string>, after map<string,string>, seq bigint")
    got = {r.id: r.row.get("tm_name") for r in cdc.apply_changes(df, "brand").collect()}
    assert got == {"9": "A3", "2": "B"}


def test_text_after_a_json_object_makes_it_invalid(spark):
    from shopstream.sources.json_feeds import json_object

    cases = {'{"a":1}': True, ' {"a":{"b":2}} ': True, "{}": True, '{"a":1} xyz': False, '{"a":1},{"b":2}': False}
    cases |= {'{"a":1}}': False, '{"a":1}],[{"b":2}': False, '{"a":': False, "": False, "7": False}
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "body string")
    got = {r.body: r.valid for r in df.select("body", json_object("body").isNotNull().alias("valid")).collect()}
    assert got == cases | {None: False}


def test_only_standard_json_counts(spark):
    from shopstream.operators.products import product_status
    from shopstream.sources.json_feeds import json_number, json_object

    bodies = ['{"a":1}', "{'a':1}", '{"a":NaN}', '{"a":"NaN"}', '{"a":1} {"a":2}', '{"a":1}} x', '{"a":1}]x', "[1]", "5", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select(json_object("body").isNotNull(), json_number("body", "a", "DOUBLE")).collect()
    assert [r[0] for r in got] == [True, False, False, True] + [False] * 7
    assert [r[1] for r in got[:4]] == [1.0, None, None, None]
    statuses = spark.createDataFrame([('{"product_status": 0, "x": []}',), ("{'product_status': 0}",), ('{"x": 1}',)], "j string")
    assert [r[0] for r in statuses.select(product_status("j")).collect()] == [0, None, None]


def test_a_gap_of_exactly_two_seconds_splits_a_session(spark):
    from shopstream.operators.windows import gap_sessions

    clicks = spark.createDataFrame([("u", t) for t in (1_000, 3_000, 4_999)], "user_name string, ts_ms long")
    got = gap_sessions(clicks, "user_name").orderBy("session_start").selectExpr("unix_millis(session_start)", "unix_millis(session_end)", "hit_count")
    assert [tuple(r) for r in got.collect()] == [(1_000, 3_000, 1), (3_000, 6_999, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sale_details_match_sql(spark, data_root, folder):
    from shopstream.plans import orders

    assert_same(orders.sale_detail_job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), orders.SALE_DETAIL_SQL)


def test_an_older_message_never_replaces_a_newer_order(spark, tmp_path):
    """Made-up orders in two files; the second brings an older state of order 1."""
    from shopstream.streaming.feeds import sale_details_stream

    profiles = spark.createDataFrame([(7, 30, "male", "Oslo", None)], "user_id long, age int, sex string, city string, professional string")
    body = '{"id":"%s","userId":"%s","orderStatus":"%s"}'
    for rows in ([(20, body % (1, 7, "paid")), (20, "{")], [(10, body % (1, 7, "new")), (10, body % (2, "x7", "new"))]):
        df = spark.createDataFrame(rows, "s long, payload string").selectExpr("timestamp_seconds(s) AS recv_ts", "payload")
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("recv_ts timestamp, payload string").parquet(str(tmp_path / "in"))
        found = sale_details_stream(spark, stream, profiles, str(tmp_path / "job"))
    got = [(r.order_id, r.user_id, r.user_city, r.order_status) for r in found.orderBy("order_id").collect()]
    assert got == [("1", 7, "Oslo", "paid"), ("2", None, None, "new")]
