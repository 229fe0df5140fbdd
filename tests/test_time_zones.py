"""Results must not depend on the session time zone: instants are handled on the UTC calendar."""

import pytest

from footfall.plans import fraud, labels, shop, subscribers, weblog
from tests.oracle import normalise

QUERIES = [
    weblog.weblog_daily_traffic,
    subscribers.average_monthly_bill_job,
    labels.label_tv_tenure,
    labels.label_broadband_tenure,
    subscribers.daily_viewing_hours_job,
    fraud.ad_time_slices,
    shop.shop_parse_events,
]


@pytest.mark.parametrize("query", QUERIES)
def test_same_rows_in_another_session_time_zone(spark, odd_dir, query):
    before = normalise(query(spark, odd_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = normalise(query(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
