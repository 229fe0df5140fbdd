"""Results must not depend on how many shuffle partitions a session uses (salting and ranges included)."""

import pytest

from footfall.plans import fraud, recommend, weblog
from tests.oracle import normalise

QUERIES = [
    fraud.ad_feature_table,
    recommend.dense_id_dictionary,
    recommend.returning_user_visits,
    recommend.nearest_item,
    weblog.weblog_user_visit_histogram,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_with_few_or_many_partitions(spark, medium_dir, query):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("2", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalise(query(spark, medium_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert results[0] == results[1]
    assert results[0]
