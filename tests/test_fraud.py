import pytest

from footfall.plans import fraud as f
from tests.oracle import assert_same

CASES = [
    (f.ad_drop_columns, f.AD_DROP_COLUMNS_SQL),
    (f.ad_time_slices, f.AD_TIME_SLICES_SQL),
    (f.ad_cookie_ip_hits, f.AD_COOKIE_IP_HITS_SQL),
    (f.ad_cookies_per_ip, f.AD_COOKIES_PER_IP_SQL),
    (f.ad_subnet16_hits, f.AD_SUBNET16_HITS_SQL),
    (f.ad_subnet24_hits, f.AD_SUBNET24_HITS_SQL),
    (f.ad_feature_table, f.AD_FEATURE_TABLE_SQL),
    (f.ad_feature_append_job, f.AD_FEATURE_APPEND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    source_dir = request.getfixturevalue(which)
    assert_same(query(spark, source_dir), source_dir, sql) >= 0


def test_loads_add_up_to_the_feature_table(spark, medium_dir):
    for _ in range(2):
        f.ad_feature_append_job(spark, medium_dir, "loaded_features")
    want = f"SELECT rank, N1, N2, N3, N4 FROM ({f.AD_FEATURE_TABLE_SQL})"
    assert assert_same(spark.table("loaded_features"), medium_dir, want) > 0
