"""Stored reports over more than one day or table: ad effect and reach, baskets, retention, customer value,
areas, searches, identities, payment forecasts and the audit of the action log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.times import parse_action_time, to_epoch_ms
from shopstream.operators import activity, ads, audit, forecast, identity, journeys, recommend
from shopstream.operators.actions import valid_actions
from shopstream.plans.ads import CLICKS_CTE
from shopstream.plans.common import DEFAULT_RUN_ID, write_report
from shopstream.plans.orders import _documents
from shopstream.sources.tables import read_table


def _stored(df: DataFrame, report: str, run_id: str) -> DataFrame:
    return write_report(df, report, run_id).drop("run_id")


DIMENSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM change_records),
e AS (
    SELECT split_part(topic, '.', 3) AS table_name, seq, ts_ms, true AS is_add, after AS image FROM c WHERE lower(op) IN ('read', 'create', 'update')
    UNION ALL
    SELECT split_part(topic, '.', 3), seq, ts_ms, false, before FROM c WHERE lower(op) IN ('delete', 'update')
),
v AS (
    SELECT *, image['id'] AS id, lead(seq) OVER w AS to_seq, lead(ts_ms) OVER w AS to_ms
    FROM e WHERE image['id'] IS NOT NULL WINDOW w AS (PARTITION BY table_name, image['id'] ORDER BY seq, is_add)
)
SELECT table_name, id, image, seq AS from_seq, to_seq, epoch_ms(ts_ms) AS valid_from, epoch_ms(to_ms) AS valid_to FROM v WHERE is_add
"""


def dimension_history_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Every version of each row of the captured tables, with the changes and times that bound it."""
    return _stored(journeys.row_versions(read_table(spark, base_dir, "change_records")), "dimension_history", run_id)


AD_CONVERSION_SQL = CLICKS_CTE + """
, pays AS (
    SELECT user_id, epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS pay_ms, row_number() OVER () AS n
    FROM user_actions WHERE pay_product_ids IS NOT NULL
),
credited AS (
    SELECT p.n, p.user_id, arg_max({'date': c.date, 'ad_id': c.ad_id}, (c.event_ms, -c.ad_id)) AS c
    FROM pays p JOIN clicks c ON p.user_id = c.user_id AND c.event_ms <= p.pay_ms AND c.event_ms >= p.pay_ms - 86400000
    GROUP BY ALL
),
earned AS (SELECT c.date AS date, c.ad_id AS ad_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credited GROUP BY ALL),
shown AS (SELECT date, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT date, ad_id, clicks, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers, coalesce(payments, 0) / clicks AS rate
FROM shown LEFT JOIN earned USING (date, ad_id)
"""


def ad_conversion_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Per ad and day: clicks, and the payments credited to the buyer's last click within 24 hours."""
    clicks = ads.distinct_clicks(read_table(spark, base_dir, "ad_click_feed")).select("user_id", "ad_id", to_epoch_ms("event_time").alias("click_ms"))
    actions = read_table(spark, base_dir, "user_actions").where("pay_product_ids is not null")
    payments = actions.select("user_id", to_epoch_ms(parse_action_time("action_time")).alias("pay_ms")).where("pay_ms is not null")
    return _stored(journeys.ad_conversions(clicks, payments), "ad_conversion", run_id)


BOUGHT_TOGETHER_SQL = """
WITH i AS (
    SELECT DISTINCT session_id, TRY_CAST(trim(unnest(string_split(pay_product_ids, ','))) AS BIGINT) AS p
    FROM user_actions WHERE pay_product_ids IS NOT NULL
),
b AS (SELECT * FROM i WHERE p IS NOT NULL),
v AS (SELECT p, count(*) AS visits FROM b GROUP BY p),
t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS pair_visits FROM b x JOIN b y ON x.session_id = y.session_id AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, pair_visits, a.visits AS a_visits, c.visits AS b_visits,
       pair_visits * (SELECT count(DISTINCT session_id) FROM b) / (a.visits * c.visits) AS lift
FROM t JOIN v a ON a.p = product_a JOIN v c ON c.p = product_b
"""


def bought_together_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Products paid for in the same visit, and how much more often than chance."""
    return _stored(journeys.bought_together(read_table(spark, base_dir, "user_actions")), "bought_together", run_id)


DEVICE_RETENTION_SQL = """
WITH s AS (
    SELECT DISTINCT json_extract_string(body, '$.mid') AS mid, CAST(recv_ts AT TIME ZONE 'UTC' AS DATE) AS day
    FROM app_log_lines WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.type') = 'startup' AND json_extract_string(body, '$.mid') IS NOT NULL
),
c AS (SELECT mid, min(day) AS cohort FROM s GROUP BY mid),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('day', cohort, (SELECT max(day) FROM s)) + 1)) AS d FROM n),
r AS (SELECT cohort, date_diff('day', cohort, day) AS d, count(*) AS active FROM s JOIN c USING (mid) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_date, CAST(d AS INTEGER) AS day_number, cohort_size, coalesce(active, 0) AS active_devices,
       coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN r USING (cohort, d)
"""


def device_retention_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Devices by the day they were first seen, and how many came back on each later day."""
    startups = activity.startups(read_table(spark, base_dir, "app_log_lines"))
    return _stored(journeys.device_retention(startups), "device_retention", run_id)


DAILY_AREA_REPORT_SQL = """
WITH a AS (SELECT u.*, coalesce(c.area, 'unknown') AS place FROM user_actions u LEFT JOIN city_info c USING (city_id))
SELECT CASE grouping(date, place) WHEN 0 THEN 'day_area' WHEN 1 THEN 'day' WHEN 2 THEN 'area' ELSE 'total' END AS level,
       date, place AS area, count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS users,
       count(search_keyword) AS searches, count(*) FILTER (WHERE click_product_id <> -1) AS clicks,
       count(order_product_ids) AS orders, count(pay_product_ids) AS payments
FROM a GROUP BY GROUPING SETS ((date, place), (date), (place), ())
"""


def daily_area_report_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Traffic and sales per day and area, with subtotals per day, per area and overall."""
    report = journeys.area_levels(read_table(spark, base_dir, "user_actions"), read_table(spark, base_dir, "city_info"))
    return _stored(report, "daily_area_report", run_id)


CUSTOMER_VALUE_SQL = """
WITH d AS (
    SELECT json_extract_string(payload, '$.id') AS id, arg_max(payload, (recv_ts, payload)) AS p FROM order_messages
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id') IS NOT NULL GROUP BY 1
),
o AS (
    SELECT json_extract_string(p, '$.userId') AS user_id, try_strptime(json_extract_string(p, '$.createTime'), '%Y-%m-%d %H:%M:%S') AS t,
           CASE WHEN json_type(p, '$.totalAmount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(p, '$.totalAmount') AS DECIMAL(28,2)) ELSE 0 END AS amount
    FROM d
),
u AS (
    SELECT user_id, strftime(max(t), '%Y-%m-%d') AS last_order_date, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
    FROM o WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount_sum) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM u
"""


def customer_value_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Buyers scored from 1 to 5 on how recently, how often and for how much they ordered."""
    orders = _documents(spark, base_dir).where("user_id is not null and create_time is not null")
    amount = F.coalesce(F.round("total_amount", 2).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    buyers = orders.groupBy("user_id").agg(
        F.max(F.to_date("create_time")).alias("last_day"), F.count("*").alias("orders"), F.sum(amount).cast("decimal(28,2)").alias("amount_sum")
    )
    buyers = _stored(buyers, "customer_orders", run_id)
    scored = journeys.score_from_rank(buyers, {"last_day": "recency_score", "orders": "frequency_score", "amount_sum": "amount_score"})
    scored = scored.withColumn("last_order_date", F.date_format("last_day", "yyyy-MM-dd"))
    columns = ["user_id", "last_order_date", "orders", "amount_sum", "recency_score", "frequency_score", "amount_score"]
    return _stored(scored.select(*columns), "customer_value", run_id)


def product_recommendations_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Ten products for every user who has clicked any, without those they have paid for.

    Each user's last click is kept back at first.  Half of these clicks teach how much a user's own
    history counts, and the other half tests the lists; the report ``recommendation_quality`` has
    the share of hits, beside that of a list of the most popular products.  The lists returned
    are made with all clicks.
    """
    events = _stored(recommend.product_actions(read_table(spark, base_dir, "user_actions")), "product_actions", run_id)
    held = recommend.last_clicks(events)
    teaching = F.pmod(F.xxhash64("user_id"), F.lit(2)) == 0
    known = _stored(recommend.counted(events, without=held), "known_actions", run_id)
    popular = _stored(recommend.popularity(known), "known_popularity", run_id)
    weight = recommend.learned_weight(known, popular, held.where(teaching))
    quality = []
    for name, own in (("own_history", weight), ("popular_only", 1e12)):
        rate = recommend.hit_rate(recommend.recommend(known, popular, own), held.where(~teaching))
        quality.append(rate.select(F.lit(name).alias("lists"), F.lit(own).alias("weight"), "users", "hit_rate"))
    write_report(quality[0].unionByName(quality[1]), "recommendation_quality", run_id)
    counts = _stored(recommend.counted(events), "all_actions", run_id)
    popular = _stored(recommend.popularity(counts), "all_popularity", run_id)
    return _stored(recommend.recommend(counts, popular, weight), "product_recommendations", run_id)


SEARCH_REPORT_SQL = """
WITH a AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_actions),
ok AS (SELECT *, lower(trim(search_keyword, ' ')) AS keyword FROM a WHERE ts IS NOT NULL),
s AS (SELECT keyword, session_id, count(*) AS n, min(ts) AS first_search FROM ok WHERE keyword <> '' GROUP BY ALL),
v AS (
    SELECT s.keyword, s.session_id, s.n, bool_or(a.click_product_id <> -1) AS clicked,
           bool_or(a.order_product_ids IS NOT NULL) AS ordered, bool_or(a.pay_product_ids IS NOT NULL) AS paid
    FROM s LEFT JOIN ok a ON a.session_id = s.session_id AND a.ts >= s.first_search GROUP BY ALL
)
SELECT keyword, sum(n) AS searches, count(session_id) AS visits, count(*) FILTER (WHERE clicked) AS click_visits,
       count(*) FILTER (WHERE ordered) AS order_visits, count(*) FILTER (WHERE paid) AS pay_visits,
       count(*) FILTER (WHERE paid) / nullif(count(session_id), 0) AS pay_rate
FROM v GROUP BY keyword
"""


def search_report_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """What visitors search for, and how often a click, an order or a payment follows in the visit."""
    actions = valid_actions(read_table(spark, base_dir, "user_actions"))
    return _stored(journeys.search_follow_ups(actions), "search_report", run_id)


ACTION_AUDIT_SQL = """
WITH a AS (
    SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL AS bad_time,
           row_number() OVER (PARTITION BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
                              order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id) > 1 AS repeated,
           min(user_id) OVER (PARTITION BY session_id) < max(user_id) OVER (PARTITION BY session_id) AND session_id IS NOT NULL AS mixed,
           CAST(search_keyword IS NOT NULL AS INT) + CAST(click_category_id IS DISTINCT FROM -1 AS INT)
           + CAST(order_category_ids IS NOT NULL AS INT) + CAST(pay_category_ids IS NOT NULL AS INT) AS kinds
    FROM user_actions
)
SELECT 'bad_time' AS check_name, count(*) AS checked_rows, count(*) FILTER (WHERE bad_time) AS failed_rows FROM a
UNION ALL SELECT 'repeated_row', count(*), count(*) FILTER (WHERE repeated) FROM a
UNION ALL SELECT 'mixed_visit', count(*), count(*) FILTER (WHERE mixed) FROM a
UNION ALL SELECT 'mixed_kind', count(*), count(*) FILTER (WHERE kinds <> 1) FROM a
UNION ALL SELECT 'unknown_user', count(*), count(*) FILTER (WHERE NOT EXISTS (FROM user_profiles p WHERE p.user_id = a.user_id)) FROM a
UNION ALL SELECT 'unknown_city', count(*), count(*) FILTER (WHERE NOT EXISTS (FROM city_info c WHERE c.city_id = a.city_id)) FROM a
UNION ALL SELECT 'unknown_product', count(*), count(*) FILTER (WHERE NOT EXISTS (FROM product_info p WHERE p.product_id = a.click_product_id))
          FROM a WHERE click_product_id IS DISTINCT FROM -1
"""


def action_audit_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Rows of the action log that fail each of seven checks; the report ``failed_actions`` has the rows."""
    actions = read_table(spark, base_dir, "user_actions")
    known = {
        "unknown_user": read_table(spark, base_dir, "user_profiles").select("user_id"),
        "unknown_product": read_table(spark, base_dir, "product_info").select("product_id"),
        "unknown_city": read_table(spark, base_dir, "city_info").select("city_id"),
    }
    ids = _stored(audit.failing_ids(actions, known), "failing_ids", run_id)
    failed = _stored(audit.failures(actions, ids), "failed_actions", run_id)
    return _stored(audit.audit_report(actions, failed), "action_audit", run_id)


AD_REACH_SQL = CLICKS_CTE + """
, d AS (SELECT DISTINCT ad_id, date FROM clicks)
SELECT f.ad_id, f.date AS from_date, t.date AS to_date, count(*) AS clicks, count(DISTINCT c.user_id) AS reach
FROM d f JOIN d t ON f.ad_id = t.ad_id AND f.date <= t.date
JOIN clicks c ON c.ad_id = f.ad_id AND c.date BETWEEN f.date AND t.date
GROUP BY ALL
"""


def ad_reach_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """How many users each ad reached in any span of days, to within a few percent.

    The report ``ad_reach_days`` keeps a summary per ad and day.  New days are added to it, and
    ``ads.span_reach`` then covers old and new ones without reading old clicks again.
    """
    days = ads.reach_days(ads.distinct_clicks(read_table(spark, base_dir, "ad_click_feed")))
    return _stored(ads.span_reach(_stored(days, "ad_reach_days", run_id)), "ad_reach", run_id)


def identity_groups_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Devices, accounts and phone numbers by the group that links join them to."""
    links = identity.identity_links(read_table(spark, base_dir, "app_log_lines"), read_table(spark, base_dir, "order_messages"))
    groups = identity.linked_groups(_stored(links, "identity_links", run_id))
    return _stored(identity.identity_map(groups), "identity_groups", run_id)


def purchase_forecast_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Every user's chance of paying in the week after the log ends.

    The model learns from the log's last week and what came before.  To see how good that is, the last week is
    also forecast by a model that knows only earlier days; the report ``forecast_quality`` compares
    it with what happened.  Dates that do not parse count for nothing; without any, all scores are 0.
    """
    days = _stored(forecast.user_days(read_table(spark, base_dir, "user_actions")), "user_days", run_id)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return _stored(days.select("user_id", F.lit(0.0).alias("score")).distinct(), "purchase_forecast", run_id)
    week = dt.timedelta(days=forecast.WEEK)

    def forecast_at(day: dt.date) -> DataFrame:
        spans = forecast.spans_within(first, day - week)
        model = forecast.learn(forecast.examples(days, day - week, spans))
        return forecast.scores(model, forecast.examples(days, day, spans))

    tested = _stored(forecast_at(last - week), "forecast_test", run_id)
    write_report(forecast.agreement(tested), "forecast_quality", run_id)
    return _stored(forecast_at(last).select("user_id", "score"), "purchase_forecast", run_id)
