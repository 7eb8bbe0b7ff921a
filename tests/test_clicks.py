import pytest

from shopstream.plans import clicks
from tests.compare import assert_same, duck

CASES = [
    (clicks.tumbling_url_counts, clicks.TUMBLING_URL_COUNTS_SQL),
    (clicks.hopping_user_counts, clicks.HOPPING_USER_COUNTS_SQL),
    (clicks.cumulating_user_counts, clicks.CUMULATING_USER_COUNTS_SQL),
    (clicks.gap_sessions, clicks.GAP_SESSIONS_SQL),
    (clicks.window_mean_ts, clicks.WINDOW_MEAN_TS_SQL),
    (clicks.window_uv, clicks.WINDOW_UV_SQL),
    (clicks.window_pv_per_uv, clicks.WINDOW_PV_PER_UV_SQL),
    (clicks.window_top_users, clicks.WINDOW_TOP_USERS_SQL),
    (clicks.leaderboard, clicks.LEADERBOARD_SQL),
    (clicks.leaderboard_job, clicks.LEADERBOARD_SQL),
    (clicks.running_counts_job, clicks.RUNNING_COUNTS_SQL),
    (clicks.late_window_counts, clicks.LATE_WINDOW_COUNTS_SQL),
    (clicks.late_rows, clicks.LATE_ROWS_SQL),
    (clicks.running_counts, clicks.RUNNING_COUNTS_SQL),
    (clicks.arrival_window_count, clicks.ARRIVAL_WINDOW_COUNT_SQL),
    (clicks.moving_average_ts, clicks.MOVING_AVERAGE_TS_SQL),
    (clicks.running_user_totals, clicks.RUNNING_USER_TOTALS_SQL),
    (clicks.adjacent_page_pairs, clicks.ADJACENT_PAGE_PAIRS_SQL),
    (clicks.sliding_page_paths, clicks.SLIDING_PAGE_PATHS_SQL),
    (clicks.count_window_mean, clicks.COUNT_WINDOW_MEAN_SQL),
    (clicks.event_time_followup, clicks.EVENT_TIME_FOLLOWUP_SQL),
    (clicks.processing_time_followup, clicks.PROCESSING_TIME_FOLLOWUP_SQL),
    (clicks.keyed_profile, clicks.KEYED_PROFILE_SQL),
    (clicks.keyed_profile_job, clicks.KEYED_PROFILE_SQL),
    (clicks.latest_hit_by_user, clicks.LATEST_HIT_BY_USER_SQL),
    (clicks.weighted_mean_ts, clicks.WEIGHTED_MEAN_TS_SQL),
    (clicks.user_url_lists, clicks.USER_URL_LISTS_SQL),
    (clicks.interval_join, clicks.INTERVAL_JOIN_SQL),
    (clicks.window_join, clicks.WINDOW_JOIN_SQL),
    (clicks.window_cogroup, clicks.WINDOW_COGROUP_SQL),
    (clicks.history_join, clicks.HISTORY_JOIN_SQL),
    (clicks.payment_reconcile, clicks.PAYMENT_RECONCILE_SQL),
    (clicks.payment_cogroup, clicks.PAYMENT_COGROUP_SQL),
    (clicks.zip_by_position, clicks.ZIP_BY_POSITION_SQL),
    (clicks.failed_login_streaks, clicks.FAILED_LOGIN_STREAKS_SQL),
    (clicks.order_pay_timeout, clicks.ORDER_PAY_TIMEOUT_SQL),
    (clicks.behaviour_rule_matches, clicks.BEHAVIOUR_RULE_MATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_click_reports_match_sql(spark, request, scale, query, sql):
    base = request.getfixturevalue(scale)
    assert_same(query(spark, base), duck(base), sql)
