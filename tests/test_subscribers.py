import pytest

from footfall.plans import labels as lab
from footfall.plans import subscriber_trends as trends, subscribers as s
from tests.oracle import assert_same

CASES = [
    (s.column_value_profile, s.COLUMN_VALUE_PROFILE_SQL),
    (s.subscriber_duplicate_counts, s.SUBSCRIBER_DUPLICATE_COUNTS_SQL),
    (s.blank_key_counts, s.BLANK_KEY_COUNTS_SQL),
    (s.multi_record_subscribers, s.MULTI_RECORD_SUBSCRIBERS_SQL),
    (s.viewing_duration_range, s.VIEWING_DURATION_RANGE_SQL),
    (s.idle_viewing_count, s.IDLE_VIEWING_COUNT_SQL),
    (s.inverted_interval_count, s.INVERTED_INTERVAL_COUNT_SQL),
    (s.clean_orders_job, s.CLEAN_ORDERS_SQL),
    (s.clean_bills_job, s.CLEAN_BILLS_SQL),
    (s.clean_subscribers_job, s.CLEAN_SUBSCRIBERS_SQL),
    (s.clean_status_events_job, s.CLEAN_STATUS_EVENTS_SQL),
    (s.clean_viewing_job, s.CLEAN_VIEWING_SQL),
    (s.subscriber_clean_job, s.SUBSCRIBER_CLEAN_JOB_SQL),
    (s.active_tv_subscribers_job, s.ACTIVE_TV_SUBSCRIBERS_SQL),
    (s.average_monthly_bill_job, s.AVERAGE_MONTHLY_BILL_SQL),
    (s.daily_viewing_hours_job, s.DAILY_VIEWING_HOURS_SQL),
    (lab.label_consume_content, lab.LABEL_CONSUME_CONTENT_SQL),
    (lab.label_tv_spend, lab.LABEL_TV_SPEND_SQL),
    (lab.label_broadband_spend, lab.LABEL_BROADBAND_SPEND_SQL),
    (lab.label_offer_name, lab.LABEL_OFFER_NAME_SQL),
    (lab.label_broadband_product, lab.LABEL_BROADBAND_PRODUCT_SQL),
    (lab.label_service_brand, lab.LABEL_SERVICE_BRAND_SQL),
    (lab.label_tv_tenure, lab.LABEL_TV_TENURE_SQL),
    (lab.label_broadband_tenure, lab.LABEL_BROADBAND_TENURE_SQL),
    (lab.subscriber_profile, lab.SUBSCRIBER_PROFILE_SQL),
    (lab.retained_subscribers_job, lab.RETAINED_SUBSCRIBERS_SQL),
    (lab.retention_target_job, lab.RETENTION_TARGET_SQL),
    (lab.retention_dataset, lab.RETENTION_DATASET_SQL),
    (trends.subscriber_churn_job, trends.SUBSCRIBER_CHURN_SQL),
    (trends.channel_audience_job, trends.CHANNEL_AUDIENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    source_dir = request.getfixturevalue(which)
    assert_same(query(spark, source_dir), source_dir, sql) >= 0


def test_each_label_kind_replaces_only_its_own_class(spark):
    def stored():
        return sorted(tuple(r) for r in spark.read.table("labels_by_class").select("phone_no", "label", "class").collect())

    def rows(klass, *phones):
        return spark.createDataFrame([(p, "x", klass) for p in phones], "phone_no string, label string, class string")

    lab.store_labels({"a": rows("a", "1", "1"), "b": rows("b", "2")}, "labels_by_class")
    assert stored() == [("1", "x", "a"), ("1", "x", "a"), ("2", "x", "b")]
    lab.store_labels({"a": rows("a", "3")}, "labels_by_class")
    assert stored() == [("2", "x", "b"), ("3", "x", "a")]
    lab.store_labels({"b": rows("b")}, "labels_by_class")
    assert stored() == [("3", "x", "a")]
    lab.store_labels({"b": rows("b", "4")}, "labels_by_class")
    assert stored() == [("3", "x", "a"), ("4", "x", "b")]
