"""Status at each viewing, survival and revenue against reference SQL, and by hand where the borders lie."""

import datetime as dt

import pytest

from footfall.operators.asof import last_event_before
from footfall.plans import subscriber_history as history
from tests.oracle import assert_same

CASES = [
    (history.viewing_status_job, history.VIEWING_STATUS_SQL),
    (history.subscriber_survival_job, history.SUBSCRIBER_SURVIVAL_SQL),
    (history.revenue_bridge_job, history.REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_against_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, sql)


def test_last_event_before_over_day_borders_and_ties(spark):
    at = lambda day, hour, minute=0: dt.datetime(2020, 1, day, hour, minute, tzinfo=dt.timezone.utc)
    events = [("a", at(1, 10), "x"), ("a", at(1, 10), "w"), ("a", at(3, 5), "y"), ("a", None, "z"), (None, at(1, 1), "q"), ("b", at(2, 0), "v")]
    rows = [(1, "a", at(1, 9, 59)), (2, "a", at(1, 10)), (3, "a", at(2, 0)), (4, "a", at(3, 4, 59)), (5, "a", at(3, 5)), (6, "a", at(9, 0)),
            (7, "a", None), (8, None, at(5, 0)), (9, "c", at(5, 0)), (10, "b", at(2, 0)), (10, "b", at(2, 0))]
    made = last_event_before(spark.createDataFrame(rows, "n int, k string, t timestamp"),
                             spark.createDataFrame(events, "k string, at timestamp, status string"), ["k"], "t", "at", "status")
    assert sorted((r.n, r.status) for r in made.collect()) == [
        (1, None), (2, "w"), (3, "w"), (4, "w"), (5, "y"), (6, "y"), (7, None), (8, None), (9, None), (10, "v"), (10, "v")]


def test_survival_by_hand(spark):
    day = lambda n: dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)
    rows = [("1", "tv", day(1), "正常", day(1)), ("1", "tv", day(5), "主动销号", day(1)),   # lasts 4 days
            ("2", "tv", day(3), "正常", day(3)),                                            # open for 6 days
            ("3", "tv", day(9), "主动销号", day(1)), ("3", "tv", day(2), "正常", day(1)),   # lasts 8 days
            ("null", "tv", day(9), "主动销号", day(1)), ("4", "tv", day(9), "正常", None)]
    made = history.line_survival(spark.createDataFrame(
        rows, "phone_no string, sm_name string, run_time timestamp, run_name string, open_time timestamp"))
    assert sorted(tuple(r) for r in made.collect()) == [("tv", 4, 3, 1, pytest.approx(2 / 3)), ("tv", 8, 1, 1, 0.0)]
