import pytest

from footfall.operators import similarity
from footfall.plans import recommend as r
from tests.oracle import assert_same

CASES = [
    (r.item_cosine_similarity, r.ITEM_COSINE_SIMILARITY_SQL),
    (r.nearest_item, r.NEAREST_ITEM_SQL),
    (r.weblog_item_cf_job, r.WEBLOG_ITEM_CF_JOB_SQL),
    (r.dense_id_dictionary, r.DENSE_ID_DICTIONARY_SQL),
    (r.encode_interactions, r.ENCODE_INTERACTIONS_SQL),
    (r.user_click_share, r.USER_CLICK_SHARE_SQL),
    (r.returning_user_visits, r.RETURNING_USER_VISITS_SQL),
    (r.visit_ratings, r.VISIT_RATINGS_SQL),
    (r.user_baskets, r.USER_BASKETS_SQL),
    (r.user_item_incidence, r.USER_ITEM_INCIDENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    source_dir = request.getfixturevalue(which)
    assert_same(query(spark, source_dir), source_dir, sql) >= 0


def test_nearest_pages_need_no_table_of_all_pairs(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(similarity, "co_occurrence", None)
    assert_same(r.nearest_item(spark, medium_dir), medium_dir, r.NEAREST_ITEM_SQL)


def test_every_rated_user_gets_ten_pages(spark, medium_dir):
    rows = r.all_user_recommendations(spark, medium_dir).collect()
    ratings = r.visit_ratings(spark, medium_dir).filter("pid IS NOT NULL")
    assert len(rows) == 10 * ratings.select("uid").distinct().count() == len({(x.userid, x.fullurl) for x in rows})
    assert all(x.userid and x.fullurl and x.rating == x.rating for x in rows)
