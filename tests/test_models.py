"""Invariants of the fitted models: sizes, splits, reloads and planted signal."""

import math

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from footfall.plans import recommend, shop
from footfall.session import job_dir
from footfall.sources.files import load_dataset


def test_weblog_recommendations_are_bounded_distinct_and_reproducible(spark, medium_dir):
    recs = recommend.weblog_als_job(spark, medium_dir)
    rows = recs.collect()
    assert rows
    assert recs.groupBy("userid").count().agg(F.max("count")).first()[0] <= 10
    assert recs.select("userid", "fullurl").distinct().count() == len(rows)
    items = {r.value for r in recommend.dense_id_dictionary(spark, medium_dir).filter("kind = 'item'").collect()}
    assert {r.fullurl for r in rows} <= items
    assert all(math.isfinite(r.rating) for r in rows)
    out = job_dir(spark, "weblog_als", medium_dir)
    model = ALSModel.load(f"{out}/model")
    again = model.recommendForAllUsers(10).select("uid", F.inline("recommendations"))
    assert again.count() == len(rows)


def test_rmse_equals_direct_calculation(spark, medium_dir):
    got = recommend.als_rmse(spark, medium_dir).first()["rmse"]
    out = job_dir(spark, "weblog_als", medium_dir)
    model = ALSModel.load(f"{out}/model").setColdStartStrategy("drop")
    errors = [(r.rating - r.prediction) ** 2 for r in model.transform(load_dataset(spark, f"{out}/test_ratings"))
              .collect()]
    assert errors and got == pytest.approx(math.sqrt(sum(errors) / len(errors)))


def test_grid_search_covers_grid_with_one_best(spark, medium_dir):
    rows = recommend.als_grid_search(spark, medium_dir).collect()
    assert len(rows) == 16
    assert len({(r["rank"], r.iterations, r.reg, r.implicit) for r in rows}) == 16
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows)


def test_grid_search_uses_two_page_blocks_and_keeps_the_errors(spark, medium_dir, monkeypatch):
    ratings = (spark.range(1200).filter("(id + id DIV 60) % 3 = 0")
               .selectExpr("CAST(id % 60 AS INT) AS uid", "CAST(id DIV 60 AS INT) AS pid",
                           "CAST(1 + id * 7 % 10 AS DOUBLE) AS rating"))
    monkeypatch.setattr(recommend, "visit_ratings", lambda *_: ratings)
    error, blocks = recommend.rmse, []

    def noting_blocks(model, test):
        blocks.append(model.itemFactors.rdd.getNumPartitions())
        return error(model, test)

    monkeypatch.setattr(recommend, "rmse", noting_blocks)
    rows = recommend.als_grid_search(spark, medium_dir).collect()
    assert blocks == [2] * 16
    train, test = recommend.split_ratings(ratings)
    for row in (rows[0], rows[1], rows[-1]):
        ten_blocks = recommend._als(row["rank"], row.iterations, row.reg, row.implicit).fit(train)
        assert row.rmse == pytest.approx(error(ten_blocks, test).first()["rmse"], rel=1e-4)


def test_page_blocks_grow_with_the_ratings():
    assert [recommend.grid_page_blocks(n) for n in (0, 20_000_000, 20_000_001, 200_000_000)] == [2, 2, 3, 20]


def test_shop_model_split_reload_and_check(spark, medium_dir):
    scored = shop.shop_als_train_job(spark, medium_dir).collect()
    assert scored and all(math.isfinite(r.prediction) for r in scored)
    out = shop.model_dir(spark, medium_dir)
    train = load_dataset(spark, f"{out}/train_ratings")
    test = load_dataset(spark, f"{out}/test_ratings")
    everything = shop.shop_ratings(spark, medium_dir)
    assert train.join(test, ["user", "item"]).count() == 0
    assert train.count() + test.count() == everything.count()
    reloaded = {(r.user, r.item): r.prediction for r in ALSModel.load(f"{out}/model").setColdStartStrategy("drop")
                .transform(test).collect()}
    assert reloaded == {(r.user, r.item): r.prediction for r in scored}
    rmse = shop.shop_als_check_job(spark, medium_dir).first()["rmse"]
    direct = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in scored) / len(scored))
    assert rmse == pytest.approx(direct)


def _accuracy(rows):
    return sum(r.label == r.predicted_label for r in rows) / len(rows)


def _majority_share(rows):
    ones = sum(r.label == 1.0 for r in rows)
    return max(ones, len(rows) - ones) / len(rows)
