import pytest

from footfall.plans import visits, weblog as w
from tests.oracle import assert_same

CASES = [
    (w.weblog_overview, w.WEBLOG_OVERVIEW_SQL),
    (w.weblog_duplicate_counts, w.WEBLOG_DUPLICATE_COUNTS_SQL),
    (w.weblog_page_type_counts, w.PAGE_TYPE_COUNTS_SQL),
    (w.weblog_page_type_pattern_counts, w.PAGE_TYPE_PATTERN_COUNTS_SQL),
    (w.weblog_url_click_counts, w.URL_CLICK_COUNTS_SQL),
    (w.weblog_top_clicked_urls, w.TOP_CLICKED_URLS_SQL),
    (w.weblog_user_visit_histogram, w.USER_VISIT_HISTOGRAM_SQL),
    (w.weblog_url_visit_histogram, w.URL_VISIT_HISTOGRAM_SQL),
    (w.weblog_dynamic_url_share, w.DYNAMIC_URL_SHARE_SQL),
    (w.weblog_dynamic_url_samples, w.DYNAMIC_URL_SAMPLES_SQL),
    (w.weblog_repeat_page_users, w.REPEAT_PAGE_USERS_SQL),
    (w.weblog_dirty_profile, w.WEBLOG_DIRTY_PROFILE_SQL),
    (w.weblog_paginated_url_counts, w.PAGINATED_URL_COUNTS_SQL),
    (w.weblog_paginated_visit_count, w.PAGINATED_VISIT_COUNT_SQL),
    (w.weblog_clean_job, w.CLEAN_LOG_SQL),
    (w.weblog_topic_slice, w.TOPIC_SLICE_SQL),
    (w.weblog_min_activity_users, w.MIN_ACTIVITY_USERS_SQL),
    (w.weblog_user_histories, w.USER_HISTORIES_SQL),
    (w.weblog_canonicalize_job, w.CANONICALIZE_SQL),
    (w.weblog_daily_traffic, w.WEBLOG_DAILY_TRAFFIC_SQL),
    (w.weblog_category_slice, w.CATEGORY_SLICE_SQL),
    (visits.weblog_session_job, visits.SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    source_dir = request.getfixturevalue(which)
    assert_same(query(spark, source_dir), source_dir, sql) >= 0
