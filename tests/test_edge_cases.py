"""Hand-worked cases for the boundaries of each rule, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from footfall.functions.url import collapse_page_numbers
from footfall.operators.similarity import cosine_similarity, most_similar
from footfall.plans import labels, recommend, subscribers, weblog
from footfall.sources.tables import SCHEMAS

T0 = dt.datetime(2015, 2, 1, 0, 0, 0)


def _log(spark, rows):
    """Visit-log rows from (realip, userid, fullurl, fullurlid) tuples; other columns filled in."""
    full = [(ip, None, None, user, T0 + dt.timedelta(seconds=i), url, kind, "h", "t", None)
            for i, (ip, user, url, kind) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["visit_log"])


def test_pagination_flag_and_canonical_url(spark):
    rows = [("1", "u", "a/x_2.html", "107001"), ("2", "u", "a/x_2.html?a=b", "107001"),
            ("3", "u", "a/x_123.html", "107001"), ("4", "u", "a/x_2.html?v=1.0", "107001"),
            ("5", "u", None, "107001"), ("6", "u", "a/x_2.html", "101003"),
            ("7", "u", "a.html?x=1", "101003"), ("8", "u", "a.html?x=1", None), ("9", "u", "a.html?x=1", "1999001")]
    got = {r.realip: (r.next_page, r.url) for r in weblog.canonicalize(_log(spark, rows)).collect()}
    assert got == {
        "1": (False, "a/x.html"), "2": (False, "a/x.html"), "3": (True, "a/x_123.html"),
        "4": (True, "a/x_2.html"), "5": (True, None), "6": (True, "a/x_2.html"),
        "7": (True, "a.html"), "8": (True, "a.html"), "9": (True, "a.html?x=1")}


def test_page_number_rewrites(spark):
    df = spark.createDataFrame([("x_12.html",), ("x_7_p2.html",), ("x_123.html",)], "fullurl string")
    assert [r[0] for r in df.select(collapse_page_numbers("fullurl")).collect()] == [
        "x.html", "x.html", "x_123.html"]


def test_pagination_lookalikes_count_once_per_pattern(spark):
    got = {r.fullurl: (r.counts, r.weight) for r in weblog.paginated_url_counts(
        _log(spark, [("1", "u", "x_2.html", "1"), ("2", "u", "x_12.html", "1")])).collect()}
    assert got == {"x_2.html": (2, 1.0), "x_12.html": (1, 0.5)}


def test_visit_histogram_shares(spark):
    got = {r.visits: (r.n_users, round(r.percent, 2), r.weight) for r in weblog.user_visit_histogram(
        _log(spark, [("a", "u", "p", "1"), ("b", "u", "p", "1"), ("c", "u", "p", "1"), ("c", "u", "q", "1")]))
        .collect()}
    assert got == {1: (2, 66.67, 1.0), 2: (1, 33.33, 0.5)}


def test_rating_bands(spark):
    rows = [(1, p, T0 + dt.timedelta(minutes=k)) for p, n in ((1, 8), (2, 9), (3, 12), (4, 13)) for k in range(n)]
    triples = spark.createDataFrame(rows, "uid int, pid int, timestamps timestamp")
    got = {r.pid: r.rating for r in recommend.ratings_from_visits(triples).collect()}
    assert got == {1: 8.0, 2: 9.0, 3: 9.0, 4: 10.0}


def test_one_page_twice_returns_but_makes_no_basket(spark):
    encoded = spark.createDataFrame(
        [("u", "p", T0, 0, 0), ("u", "p", T0 + dt.timedelta(hours=1), 0, 0)],
        "userid string, fullurl string, timestamps timestamp, uid int, pid int")
    assert recommend.returning_visits(encoded).count() == 2
    assert recommend.baskets(encoded).count() == 0


def test_cosine_values_and_nearest_items(spark):
    pairs = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u2", "c"), ("u3", "a")],
                                  "realip string, fullurl string")
    sims = {(r.item, r.other): r.similarity for r in cosine_similarity(pairs, "realip", "fullurl").collect()}
    assert sims[("a", "b")] == pytest.approx(2 / math.sqrt(6))
    assert sims[("a", "c")] == pytest.approx(1 / math.sqrt(3))
    assert sims[("b", "c")] == pytest.approx(1 / math.sqrt(2))
    nearest = {r.item: r.nearest for r in most_similar(cosine_similarity(pairs, "realip", "fullurl")).collect()}
    assert nearest == {"a": "b", "b": "a", "c": "b"}


def _bills(spark, rows):
    return spark.createDataFrame(
        [("t", p, "0J", ts, "HC级", "00", brand, pay, fav) for p, ts, brand, pay, fav in rows],
        SCHEMAS["bill_events"])


def test_tv_spend_bands_include_the_gap(spark):
    june = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)
    values = {"a": -30.0, "b": 10.0, "c": 26.5, "d": 30.0, "e": 46.5, "f": 66.5}
    bills = _bills(spark, [(p, june, "数字电视", v * 3, 0.0) for p, v in values.items()]
                   + [("g", june, "数字电视", 5.0, None)])
    got = {r.phone_no: r.label for r in labels.tv_spend(bills).collect()}
    assert got == {"a": "NULL", "b": "电视超低消费", "c": "NULL", "d": "电视低消费", "e": "电视中等消费",
                   "f": "电视高消费", "g": None}


def test_bill_window_is_three_months_before_the_anchor_of_every_brand(spark):
    def month(m):
        return dt.datetime(2018, m, 1, tzinfo=dt.timezone.utc)
    bills = _bills(spark, [("a", month(7), "数字电视", 30.0, 0.0), ("a", month(5), "珠江宽频", 30.0, 0.0),
                           ("a", month(4), "数字电视", 300.0, 0.0), ("b", month(3), "珠江宽频", 90.0, 0.0)])
    tv = {r.phone_no: r.avg_bill for r in subscribers.average_monthly_bill(bills, "tv").collect()}
    assert tv == {"a": 20.0}
    broadband = {r.phone_no: r.avg_bill for r in subscribers.average_monthly_bill(bills, "broadband").collect()}
    assert broadband == {"a": 120.0, "b": 30.0}


def test_tenure_uses_the_earliest_open_time_and_its_bands(spark):
    def opened(y, m, d):
        return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)
    rows = [("a", opened(2015, 8, 1)), ("b", opened(2015, 7, 31)), ("c", opened(2012, 8, 1)),
            ("d", opened(2012, 7, 1)), ("e", None), ("e", opened(2017, 1, 1)), ("f", opened(2017, 1, 1))]
    msgs = spark.createDataFrame(
        [("t", p, "数字电视", "正常", "d0", "HC级", "00", None, "", "", o, "") for p, o in rows],
        SCHEMAS["user_messages"])
    got = {r.phone_no: r.label for r in labels.tv_tenure(msgs).collect()}
    assert got == {"a": "新用户", "b": "中等用户", "c": "中等用户", "d": "老用户", "e": None, "f": "新用户"}


def test_owner_rule_drops_nulls_and_keeps_short_code(spark):
    rows = [("1", "HC级", "2"), ("2", "HC级", "02"), ("3", None, "00"), ("4", "HC级", None), ("5", "EA级", "00")]
    bills = spark.createDataFrame([("t", p, "0J", T0, n, c, "数字电视", 1.0, 0.0) for p, n, c in rows],
                                  SCHEMAS["bill_events"])
    assert [r.phone_no for r in subscribers.clean_bills(bills).collect()] == ["1"]
    assert subscribers.clean_bills(bills.unionByName(bills)).filter(F.col("phone_no") == "1").count() == 1


def test_recommendations_decode_to_text(spark):
    recs = spark.createDataFrame([(0, [(1, 0.5), (0, 0.25)]), (1, [])],
                                 "uid int, recommendations array<struct<pid:int,rating:float>>")
    users = spark.createDataFrame([("u0", 0), ("u1", 1)], "userid string, uid int")
    items = spark.createDataFrame([(None, 0), ("p1", 1)], "fullurl string, pid int")
    got = sorted((tuple(r) for r in recommend.decode_recommendations(recs, users, items).collect()), key=repr)
    assert got == sorted([("u0", None, 0.25), ("u0", "p1", 0.5)], key=repr)
