"""Reports over the click stream (``page_hits``), logins, order events and payments:
event-time windows, per-user sequences, stream joins and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import joins, sequences, windows
from shopstream.sources.tables import read_table

ORDER_TS = ["ts_ms", "url"]
# Per-user orders are numbered per hour of event time, so a busy user spreads over tasks.
HOUR_MS = 3_600_000


def hour_bucket(ts_ms: str = "ts_ms") -> F.Column:
    return F.floor(F.col(ts_ms) / HOUR_MS)


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_hits")


def _order_creates(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        read_table(spark, base_dir, "order_events")
        .where(F.col("event_type") == "create")
        .select("user_name", "order_id", F.col("ts_ms").alias("order_ts"))
    )


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hits(spark, base_dir).select("user_name", "url", F.col("ts_ms").alias("click_ts"))


# ---- windows -------------------------------------------------------------------------

TUMBLING_URL_COUNTS_SQL = """
SELECT epoch_ms(ts_ms - ts_ms % 10000) AS window_start, epoch_ms(ts_ms - ts_ms % 10000 + 10000) AS window_end,
       url, count(*) AS view_count
FROM page_hits GROUP BY ALL
"""


def tumbling_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL in 10-second tumbling windows."""
    return windows.window_count(_hits(spark, base_dir), "url", "10 seconds", count_name="view_count")


HOPPING_USER_COUNTS_SQL = """
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, user_name, count(*) AS hit_count
FROM (SELECT user_name, unnest([ts_ms - ts_ms % 5000, ts_ms - ts_ms % 5000 - 5000]) AS s FROM page_hits)
GROUP BY ALL
"""


def hopping_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10-second windows sliding every 5 seconds."""
    return windows.window_count(_hits(spark, base_dir), "user_name", "10 seconds", "5 seconds", count_name="hit_count")


CUMULATING_USER_COUNTS_SQL = """
SELECT epoch_ms(s) AS window_start, epoch_ms(e) AS window_end, user_name, count(*) AS hit_count
FROM (
    SELECT user_name, ts_ms - ts_ms % 10000 AS s, unnest([ts_ms - ts_ms % 10000 + 5000, ts_ms - ts_ms % 10000 + 10000]) AS e, ts_ms
    FROM page_hits
) WHERE ts_ms < e GROUP BY ALL
"""


def cumulating_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in windows sharing a 10-second start and growing by 5 seconds."""
    return windows.cumulating_count(_hits(spark, base_dir), "user_name", 5000, 10000, count_name="hit_count")


GAP_SESSIONS_SQL = """
WITH o AS (
    SELECT user_name, ts_ms,
           CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) < 2000 THEN 0 ELSE 1 END AS new_s
    FROM page_hits
),
n AS (SELECT *, sum(new_s) OVER (PARTITION BY user_name ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 2000) AS session_end, count(*) AS hit_count
FROM n GROUP BY user_name, sid
"""


def gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks split into sessions by 2 seconds of inactivity."""
    return windows.gap_sessions(_hits(spark, base_dir), "user_name", 2000)


WINDOW_MEAN_TS_SQL = """
SELECT epoch_ms(ts_ms - ts_ms % 10000) AS window_start, epoch_ms(ts_ms - ts_ms % 10000 + 10000) AS window_end,
       user_name, count(*) AS hit_count, CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS mean_ts
FROM page_hits GROUP BY ALL
"""


def window_mean_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and floored mean click time per user and 10-second window."""
    return windows.window_mean(_hits(spark, base_dir), "user_name", "10 seconds")


WINDOW_UV_SQL = """
SELECT epoch_ms(ts_ms - ts_ms % 10000) AS window_start, epoch_ms(ts_ms - ts_ms % 10000 + 10000) AS window_end,
       count(DISTINCT user_name) AS distinct_users
FROM page_hits GROUP BY ALL
"""


def window_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per 10-second window."""
    return windows.window_distinct(_hits(spark, base_dir), "user_name", "10 seconds").select(
        "window_start", "window_end", "distinct_users"
    )


WINDOW_PV_PER_UV_SQL = """
WITH w AS (
    SELECT user_name, unnest(range((ts_ms - 10000) // 3000 + 1, ts_ms // 3000 + 1)) * 3000 AS s FROM page_hits
)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS views,
       count(DISTINCT user_name) AS distinct_users, count(*) / count(DISTINCT user_name) AS pv_per_uv
FROM w GROUP BY s
"""


def window_pv_per_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per distinct user in 10-second windows sliding every 3 seconds."""
    return windows.window_distinct(_hits(spark, base_dir), "user_name", "10 seconds", "3 seconds")


WINDOW_TOP_USERS_SQL = """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, user_name, hit_count FROM (
    SELECT epoch_ms(ts_ms - ts_ms % 10000) AS window_start, epoch_ms(ts_ms - ts_ms % 10000 + 10000) AS window_end,
           user_name, count(*) AS hit_count,
           row_number() OVER (PARTITION BY ts_ms - ts_ms % 10000 ORDER BY count(*) DESC, user_name) AS rank
    FROM page_hits GROUP BY ts_ms - ts_ms % 10000, user_name
) WHERE rank <= 2
"""


def window_top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most active users of each 10-second window."""
    return windows.window_top_n(_hits(spark, base_dir), "user_name", "10 seconds", None, 2, count_name="hit_count")


LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hit_count DESC, user_name) AS INTEGER) AS rank, user_name, hit_count
FROM (SELECT user_name, count(*) AS hit_count FROM page_hits GROUP BY 1)
QUALIFY rank <= 2
"""


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most active users over all clicks."""
    return windows.leaderboard(_hits(spark, base_dir), "user_name", 2)


def leaderboard_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The two most active users, kept current over the click stream in a stored board."""
    from shopstream.sources.tables import stream_table
    from shopstream.streaming.clicks import leaderboard_stream
    from shopstream.workspace import job_folder

    hits = stream_table(spark, base_dir, "page_hits", max_files_per_trigger)
    return leaderboard_stream(spark, hits, job_folder(spark, "leaderboard", run_id), 2)


_WATERMARK_CTE = """
WITH wm AS (
    SELECT h.*, max(ts_ms) OVER (ORDER BY recv_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms,
           ts_ms - ts_ms % 10000 AS ws
    FROM page_hits h
),
tagged AS (
    SELECT *, watermark_ms IS NOT NULL AND ws + 10000 + 60000 <= watermark_ms AS diverted FROM wm
)
"""

LATE_WINDOW_COUNTS_SQL = _WATERMARK_CTE + """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, url, count(*) AS view_count
FROM tagged WHERE NOT diverted GROUP BY ws, url
"""

LATE_ROWS_SQL = _WATERMARK_CTE + """
SELECT user_name, url, ts_ms, epoch_ms(ws) AS window_start, watermark_ms FROM tagged WHERE diverted
"""


def late_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL and 10-second window, accepting rows up to one minute late."""
    return windows.late_window_counts(_hits(spark, base_dir), "url", 10000, 60000)


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks that came too late for their 10-second window (over a minute past it)."""
    return windows.late_rows(_hits(spark, base_dir), 10000, 60000).select(
        "user_name", "url", "ts_ms", "window_start", "watermark_ms"
    )


RUNNING_COUNTS_SQL = "SELECT url, count(*) AS view_count FROM page_hits GROUP BY url"


def running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total views per URL over everything seen."""
    return _hits(spark, base_dir).groupBy("url").agg(F.count("*").alias("view_count"))


def running_counts_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Total views per URL kept by a streaming query across batches and restarts."""
    from shopstream.sources.tables import stream_table
    from shopstream.streaming.clicks import running_url_counts
    from shopstream.workspace import job_folder

    hits = stream_table(spark, base_dir, "page_hits", max_files_per_trigger)
    return running_url_counts(spark, hits, job_folder(spark, "running_counts", run_id))


ARRIVAL_WINDOW_COUNT_SQL = """
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 6000) AS window_end, url, count(*) AS view_count
FROM (SELECT url, unnest([recv_ms - recv_ms % 3000, recv_ms - recv_ms % 3000 - 3000]) AS s FROM page_hits)
GROUP BY ALL
"""


def arrival_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per URL in 6-second windows sliding every 3 seconds of arrival time."""
    return windows.window_count(_hits(spark, base_dir), "url", "6 seconds", "3 seconds", ts_ms="recv_ms", count_name="view_count")


# ---- per-user sequences --------------------------------------------------------------

MOVING_AVERAGE_TS_SQL = """
WITH w AS (
    SELECT user_name, ts_ms, url,
           sum(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, url ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s,
           count(*) OVER (PARTITION BY user_name ORDER BY ts_ms, url ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS c
    FROM page_hits
)
SELECT user_name, ts_ms, url, CAST(s // c AS BIGINT) AS avg_ts FROM w
"""


def moving_average_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the floored mean time of it and the user's three clicks before."""
    return sequences.moving_average(_hits(spark, base_dir), "user_name", ORDER_TS, "ts_ms", 3, "avg_ts", hour_bucket()).select(
        "user_name", "ts_ms", "url", "avg_ts"
    )


RUNNING_USER_TOTALS_SQL = """
SELECT user_name, ts_ms, url, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS running_count
FROM page_hits
"""


def running_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the user's running click count up to it."""
    return sequences.running_count(_hits(spark, base_dir), "user_name", ORDER_TS, bucket=hour_bucket()).select(
        "user_name", "ts_ms", "url", "running_count"
    )


ADJACENT_PAGE_PAIRS_SQL = """
SELECT user_name, ts_ms, url, lead(url) OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS next_url FROM page_hits
"""


def adjacent_page_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the same user's next clicked URL."""
    return sequences.with_next(_hits(spark, base_dir), "user_name", ORDER_TS, "url", "next_url", hour_bucket()).select(
        "user_name", "ts_ms", "url", "next_url"
    )


SLIDING_PAGE_PATHS_SQL = """
SELECT user_name, start_ts, [url, u1, u2] AS path FROM (
    SELECT user_name, ts_ms AS start_ts, url,
           lead(url, 1) OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS u1,
           lead(url, 2) OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS u2,
           lead(ts_ms, 2) OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS t2
    FROM page_hits
) WHERE t2 IS NOT NULL
"""


def sliding_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of three consecutive URLs a user clicked."""
    return sequences.sliding_sequences(_hits(spark, base_dir), "user_name", ORDER_TS, "url", 3, "path", hour_bucket()).select(
        "user_name", F.col("ts_ms").alias("start_ts"), "path"
    )


COUNT_WINDOW_MEAN_SQL = """
SELECT user_name, position, CAST(s // 5 AS BIGINT) AS mean_ts FROM (
    SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, url) AS position,
           sum(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, url ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
    FROM page_hits
) WHERE position % 5 = 0
"""


def count_window_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fifth click of a user: the floored mean time of the user's last five clicks."""
    return sequences.count_window(_hits(spark, base_dir), "user_name", ORDER_TS, "ts_ms", 5, 5, hour_bucket())


def periodic_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, clicks in successive 10-second periods, each opened by a click."""
    return sequences.periodic_count(_hits(spark, base_dir), "user_name", "ts_ms", 10000, HOUR_MS)


EVENT_TIME_FOLLOWUP_SQL = """
SELECT user_name, 'event' AS kind, ts_ms AS at_ms FROM page_hits
UNION ALL
SELECT DISTINCT user_name, 'followup', ts_ms + 10000 FROM page_hits
"""


def event_time_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click, and one follow-up per user ten seconds of event time after a click."""
    return sequences.with_followups(_hits(spark, base_dir), "user_name", "ts_ms", 10000)


PROCESSING_TIME_FOLLOWUP_SQL = """
SELECT user_name, 'event' AS kind, recv_ms AS at_ms FROM page_hits
UNION ALL
SELECT DISTINCT user_name, 'followup', recv_ms + 5000 FROM page_hits
"""


def processing_time_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click, and one follow-up per user five seconds of arrival time after a click;
    the raw clicks are also written unchanged to a side output folder."""
    from shopstream.workspace import job_folder

    hits = _hits(spark, base_dir)
    hits.write.mode("overwrite").parquet(f"{job_folder(spark, 'processing_time_followup')}/raw")
    return sequences.with_followups(hits, "user_name", "recv_ms", 5000)


KEYED_PROFILE_SQL = """
SELECT user_name, count(*) AS hit_count,
       arg_max(url, (ts_ms, url)) AS last_url, max(ts_ms) AS last_ts,
       list(url ORDER BY ts_ms, url) AS urls,
       arg_min(url, (recv_ms, ts_ms, url)) AS first_url, max(ts_ms) AS latest_ts
FROM page_hits GROUP BY user_name
"""


def keyed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: clicks, latest click, URL history in time order, and the first URL to arrive."""
    from shopstream.operators.aggregates import keyed_profile as profile

    return profile(_hits(spark, base_dir), "user_name")


def keyed_profile_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user profiles kept in streaming state across batches and restarts, read back."""
    from shopstream.sources.tables import stream_table
    from shopstream.streaming.clicks import keyed_profiles
    from shopstream.workspace import job_folder

    hits = stream_table(spark, base_dir, "page_hits", max_files_per_trigger)
    return keyed_profiles(spark, hits, job_folder(spark, "keyed_profile", run_id))


LATEST_HIT_BY_USER_SQL = """
SELECT user_name, arg_max(url, (ts_ms, url)) AS url, max(ts_ms) AS ts_ms FROM page_hits GROUP BY user_name
"""


def latest_hit_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest click (ties by URL descending)."""
    from shopstream.operators.aggregates import latest_by_key

    return latest_by_key(_hits(spark, base_dir), "user_name", ["ts_ms", "url"]).select("user_name", "url", "ts_ms")


WEIGHTED_MEAN_TS_SQL = """
SELECT user_name, CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS weighted_mean FROM page_hits GROUP BY 1
"""


def weighted_mean_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the floored weighted mean click time, weight one per click."""
    from shopstream.operators.aggregates import weighted_mean

    hits = _hits(spark, base_dir).withColumn("_w", F.lit(1))
    return weighted_mean(hits, "user_name", "ts_ms", "_w", "weighted_mean")


USER_URL_LISTS_SQL = "SELECT user_name, count(*) AS hit_count, list_sort(list(url)) AS urls FROM page_hits GROUP BY 1"


def user_url_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """All URLs each user clicked, sorted, repeats kept."""
    return _hits(spark, base_dir).groupBy("user_name").agg(
        F.count("*").alias("hit_count"), F.array_sort(F.collect_list("url")).alias("urls")
    )


# ---- joins -----------------------------------------------------------------------------

INTERVAL_JOIN_SQL = """
SELECT o.user_name, o.order_id, o.ts_ms AS order_ts, h.url, h.ts_ms AS click_ts
FROM order_events o JOIN page_hits h ON o.user_name = h.user_name
 AND h.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
WHERE o.event_type = 'create'
"""


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each created order with the user's clicks from 5 s before to 10 s after it."""
    return joins.interval_join(
        _order_creates(spark, base_dir), _clicks(spark, base_dir), "user_name", "order_ts", "click_ts", -5000, 10000
    ).select("user_name", "order_id", "order_ts", "url", "click_ts")


WINDOW_JOIN_SQL = """
SELECT epoch_ms(o.ts_ms - o.ts_ms % 5000) AS window_start, o.user_name, o.order_id, o.ts_ms AS order_ts,
       h.url, h.ts_ms AS click_ts
FROM order_events o JOIN page_hits h ON o.user_name = h.user_name
 AND o.ts_ms - o.ts_ms % 5000 = h.ts_ms - h.ts_ms % 5000
WHERE o.event_type = 'create'
"""


def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and clicks of the same user in the same 5-second window."""
    return joins.window_join(
        _order_creates(spark, base_dir), _clicks(spark, base_dir), "user_name", "order_ts", "click_ts", 5000
    ).select("window_start", "user_name", "order_id", "order_ts", "url", "click_ts")


WINDOW_COGROUP_SQL = """
WITH t AS (
    SELECT user_name, ts_ms - ts_ms % 5000 AS w, order_id AS o, NULL AS u FROM order_events WHERE event_type = 'create'
    UNION ALL
    SELECT user_name, ts_ms - ts_ms % 5000, NULL, url FROM page_hits
)
SELECT epoch_ms(w) AS window_start, user_name,
       coalesce(list_sort(list(o) FILTER (WHERE o IS NOT NULL)), CAST([] AS VARCHAR[])) AS order_ids,
       coalesce(list_sort(list(u) FILTER (WHERE u IS NOT NULL)), CAST([] AS VARCHAR[])) AS urls
FROM t GROUP BY w, user_name
"""


def window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 5-second window, the orders and the clicked URLs."""
    return joins.window_cogroup(
        _order_creates(spark, base_dir), _clicks(spark, base_dir), "user_name", "order_ts", "click_ts",
        "order_id", "url", 5000, "order_ids", "urls",
    )


HISTORY_JOIN_SQL = """
SELECT o.user_name, o.order_id, o.ts_ms AS order_ts, h.url, h.ts_ms AS click_ts
FROM order_events o JOIN page_hits h ON o.user_name = h.user_name WHERE o.event_type = 'create'
"""


def history_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with every click of the same user."""
    return joins.history_join(_order_creates(spark, base_dir), _clicks(spark, base_dir), "user_name").select(
        "user_name", "order_id", "order_ts", "url", "click_ts"
    )


def _payments(spark: SparkSession, base_dir: str):
    p = read_table(spark, base_dir, "payment_records")
    return p.where(F.col("source") == "app"), p.where(F.col("source") == "third-party")


PAYMENT_RECONCILE_SQL = """
WITH a AS (
    SELECT order_id, ts_ms AS app_ts, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms) AS k
    FROM payment_records WHERE source = 'app'
),
g AS (
    SELECT order_id, ts_ms AS gateway_ts, status,
           row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, status NULLS FIRST) AS k
    FROM payment_records WHERE source = 'third-party'
),
p AS (
    SELECT coalesce(a.order_id, g.order_id) AS order_id, app_ts, gateway_ts, status,
           app_ts IS NOT NULL AND gateway_ts IS NOT NULL AND abs(app_ts - gateway_ts) <= 5000 AS ok
    FROM a FULL OUTER JOIN g ON a.order_id = g.order_id AND a.k = g.k
)
SELECT order_id, 'matched' AS result, app_ts, gateway_ts, status FROM p WHERE ok
UNION ALL SELECT order_id, 'missing_gateway', app_ts, NULL, NULL FROM p WHERE app_ts IS NOT NULL AND NOT ok
UNION ALL SELECT order_id, 'missing_app', NULL, gateway_ts, status FROM p WHERE gateway_ts IS NOT NULL AND NOT ok
"""


def payment_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """App and gateway payments matched per order within 5 seconds, with every unmatched record."""
    app, gateway = _payments(spark, base_dir)
    return joins.reconcile(app, gateway, "order_id", "ts_ms", 5000)


PAYMENT_COGROUP_SQL = """
SELECT order_id,
       coalesce(list_sort(list(ts_ms) FILTER (WHERE source = 'app')), CAST([] AS BIGINT[])) AS app_ts,
       coalesce(list_sort(list(ts_ms) FILTER (WHERE source = 'third-party')), CAST([] AS BIGINT[])) AS gateway_ts
FROM payment_records WHERE source IN ('app', 'third-party') GROUP BY order_id
"""


def payment_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, both feeds' payment times side by side."""
    app, gateway = _payments(spark, base_dir)
    return joins.cogroup(app, gateway, "order_id", "ts_ms", "ts_ms", "app_ts", "gateway_ts")


ZIP_BY_POSITION_SQL = """
SELECT a.position, a.order_id, b.ts_ms FROM
 (SELECT order_id, row_number() OVER (ORDER BY order_id) - 1 AS position FROM payment_records) a
 JOIN (SELECT ts_ms, row_number() OVER (ORDER BY ts_ms) - 1 AS position FROM payment_records) b USING (position)
"""


def zip_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment order ids in id order paired with payment times in time order, by position."""
    p = read_table(spark, base_dir, "payment_records")
    return joins.zip_by_position(p.select("order_id"), p.select("ts_ms"), ["order_id"], ["ts_ms"]).select(
        "position", "order_id", "ts_ms"
    )


# ---- patterns --------------------------------------------------------------------------

FAILED_LOGIN_STREAKS_SQL = """
SELECT user_name, t0 AS first_ts, t1 AS second_ts, ts_ms AS third_ts FROM (
    SELECT user_name, ts_ms, event_type = 'fail' AS f,
           lag(event_type = 'fail', 1) OVER w AS f1, lag(event_type = 'fail', 2) OVER w AS f2,
           lag(ts_ms, 2) OVER w AS t0, lag(ts_ms, 1) OVER w AS t1
    FROM login_events WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, ip_address)
) WHERE coalesce(f, false) AND coalesce(f1, false) AND coalesce(f2, false)
"""


def failed_login_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every third-or-later failure in an unbroken run of failed logins of a user."""
    logins = read_table(spark, base_dir, "login_events")
    m = sequences.consecutive_matches(
        logins, "user_name", ["ts_ms", "ip_address"], F.col("event_type") == "fail", "ts_ms", 3, hour_bucket()
    )
    return m.select("user_name", F.col("_t0").alias("first_ts"), F.col("_t1").alias("second_ts"), F.col("_t2").alias("third_ts"))


ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (SELECT * FROM order_events WHERE event_type = 'create'),
p AS (SELECT * FROM order_events WHERE event_type = 'pay'),
m AS (
    SELECT c.user_name, c.order_id, c.ts_ms AS create_ts,
           (SELECT min(p.ts_ms) FROM p WHERE p.user_name = c.user_name AND p.order_id = c.order_id AND p.ts_ms >= c.ts_ms) AS nxt
    FROM c
)
SELECT user_name, order_id, create_ts,
       CASE WHEN nxt - create_ts < 900000 THEN nxt END AS pay_ts,
       CASE WHEN nxt - create_ts < 900000 THEN 'paid' ELSE 'timed_out' END AS result
FROM m
"""


def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each created order as paid within 15 minutes or timed out."""
    events = read_table(spark, base_dir, "order_events")
    return sequences.followed_within(events, ["user_name", "order_id"], "event_type", "ts_ms", "create", "pay", 900000)


# Behaviour rules in force from a UTC instant: (valid_from, first kind, second kind).
BEHAVIOUR_RULES = (
    ("2025-11-01 00:00:00", "search", "order"),
    ("2025-11-16 00:00:00", "click", "pay"),
)

BEHAVIOUR_RULE_MATCHES_SQL = """
WITH a AS (
    SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN search_keyword IS NOT NULL THEN 'search'
                WHEN click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                ELSE 'pay' END AS kind
    FROM user_actions
),
p AS (
    SELECT user_id, lag(kind) OVER w AS first_kind, kind AS second_kind, lag(ts) OVER w AS first_time, ts AS second_time
    FROM a WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, page_id, kind)
)
SELECT * FROM p WHERE
 (second_time >= TIMESTAMP '2025-11-16 00:00:00' AND first_kind = 'click' AND second_kind = 'pay')
 OR (second_time >= TIMESTAMP '2025-11-01 00:00:00' AND second_time < TIMESTAMP '2025-11-16 00:00:00'
     AND first_kind = 'search' AND second_kind = 'order')
"""


def action_kind() -> F.Column:
    return (
        F.when(F.col("search_keyword").isNotNull(), "search")
        .when(F.col("click_category_id") != -1, "click")
        .when(F.col("order_category_ids").isNotNull(), "order")
        .otherwise("pay")
    )


def behaviour_rule_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose last two actions equal the behaviour rule in force."""
    from shopstream.operators.actions import valid_actions

    actions = valid_actions(read_table(spark, base_dir, "user_actions")).withColumn("kind", action_kind())
    # One account holds a large share of all actions: number its rows per day.
    return sequences.rule_matches(
        actions, "user_id", ["ts", "session_id", "page_id", "kind"], "kind", "ts", BEHAVIOUR_RULES, F.to_date("ts")
    )
