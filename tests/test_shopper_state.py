"""Live carts and visits over several micro-batches and restarts, compared with the same work in batch."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.session import job_dir
from footfall.streaming import shopper_state as live
from tests.oracle import assert_same

CASES = [(live.shop_cart_stream_job, live.SHOP_CARTS_SQL), (live.stream_shop_visits, live.SHOP_VISITS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["carts", "visits"])
def test_odd_messages(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _messages(folder, batches):
    """Made-up messages ``(seconds after nine, tel, goods, action)``, one file a micro-batch."""
    seq = 0
    for k, rows in enumerate(batches):
        lines = [f"11{1565168400 + at},Ann,30,woman,{goods},2.50,415077,{action},{tel},a@x.example,2019-08-07"
                 for at, tel, goods, action in rows]
        ids = list(range(seq, seq + len(rows)))
        seq += len(rows)
        pq.write_table(pa.table({"seq": pa.array(ids, pa.int64()), "arrived": pa.array([0] * len(ids), pa.timestamp("us", "UTC")),
                                 "line": lines}), f"{folder}/shop_log_{k}.parquet")


def test_carts_at_the_borders_and_reported_before_the_end(spark, tmp_path):
    _messages(tmp_path, [[(0, "1", "7", "cart"), (1, "1", "7", "cart"), (5, "2", "7", "cart"), (3601, "1", "7", "buy")],
                         [(900, "2", "7", "buy"), (3000, "2", "7", "buy")], [(9000, "3", "7", "pv")], [(9001, "3", "7", "cart")]])
    made = {r.seq: r.paid_time and int(r.paid_time.timestamp()) - 1565168400 for r in
            live.shop_cart_stream_job(spark, str(tmp_path), 1).collect()}
    # exactly an hour later still pays; the purchase that comes late but is older than the watermark doesn't count
    assert made[0] is None and made[1] == 3601 and set(made) == {0, 1, 2, 7}
    stored = spark.read.parquet(f"{job_dir(spark, 'shop_carts', str(tmp_path))}/result")
    assert {r.seq for r in stored.filter(F.col("settled") & F.col("paid_at").isNull()).collect()} >= {0}


def test_a_late_event_joins_two_visits(spark, tmp_path):
    _messages(tmp_path, [[(0, "1", "7", "pv"), (1800, "1", "8", "buy"), (3601, "1", "7", "pv")], [(3000, "1", "7", "buy")]])
    first = live.stream_shop_visits(spark, str(tmp_path), 1).collect()
    assert [(r.n_events, r.n_goods, r.spent) for r in first] == [(4, 2, 5.0)]
    assert (first[0].visit_end - first[0].visit_start).seconds == 3601


@pytest.mark.parametrize("job,folder", [(live.shop_cart_stream_job, "shop_carts"), (live.stream_shop_visits, "shop_visits")])
def test_many_shoppers_share_a_state(spark, tmp_path, job, folder):
    _messages(tmp_path, [[(k % 60, str(k), "7", "cart") for k in range(1500)]])
    assert job(spark, str(tmp_path)).count() == 1500
    states = spark.read.format("statestore").load(f"{job_dir(spark, folder, str(tmp_path))}/checkpoint")
    assert 0 < states.count() <= live.GROUPS
