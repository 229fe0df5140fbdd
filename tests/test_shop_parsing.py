"""Shop line parsing on made-up lines covering every kind of malformed message."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions.parse import epoch_key_time, parse_double, parse_int, parse_long
from footfall.plans.shop import interaction_ratings, parse_messages, quarantined

GOOD = "421565168403,Aeokz,46,woman,310142,488.41,415066,buy,1007774,a@mail.example,2019-08-07"


def _messages(spark, lines):
    arrived = dt.datetime(2019, 8, 7, 9, 0, 0)
    return spark.createDataFrame([(i, arrived, line) for i, line in enumerate(lines)],
                                 "seq long, arrived timestamp, line string")


def test_field_count_rules(spark):
    # Made-up shop messages for the test.
    lines = [
        GOOD,
        GOOD + ",",                                   # one trailing comma: removed, still 11 fields
        GOOD + ",,,",                                 # several trailing commas: all removed
        GOOD.replace("Aeokz", "Ae,okz"),              # comma inside the name: 12 fields
        GOOD.rsplit(",", 1)[0] + ",",                 # empty last field: 10 fields once the comma goes
        GOOD.rsplit(",", 1)[0],                       # a field missing
        "",                                           # empty line
        '{"type": "heartbeat"}',                      # heartbeat message
    ]
    msgs = _messages(spark, lines)
    kept = sorted(r.seq for r in parse_messages(msgs).collect())
    dropped = sorted(r.seq for r in quarantined(msgs).collect())
    assert kept == [0, 1, 2]
    assert dropped == [3, 4, 5, 6, 7]


def test_typed_fields(spark):
    base = GOOD.split(",")

    def line(**over):
        fields = dict(zip(["row_key", "name", "age", "sex", "goods_no", "price", "store_id", "action", "tel",
                           "email", "buy_date"], base))
        fields.update(over)
        return ",".join(fields.values())

    lines = [line(), line(age="unknown"), line(price=""), line(price="N/A"), line(price="-"), line(price="12.5元"),
             line(price="12."), line(price=".5"), line(price="-3"), line(age="99999999999"), line(row_key="4215651684"),
             line(row_key="42156516840x"), line(age=" 46")]
    rows = {r.seq: r for r in parse_messages(_messages(spark, lines)).collect()}
    assert rows[0].age == 46 and rows[0].price == 488.41
    assert rows[0].event_time == dt.datetime(2019, 8, 7, 9, 0, 3)
    assert rows[1].age is None
    assert [rows[i].price for i in range(2, 9)] == [None, None, None, None, 12.0, 0.5, -3.0]
    assert rows[9].age is None
    assert rows[10].event_time is None and rows[11].event_time is None
    assert rows[12].age is None


def test_ratings_skip_non_integer_ids_and_count_redeliveries(spark):
    lines = [GOOD, GOOD, GOOD.replace("1007774", "10077x4"), GOOD.replace("310142", "31014999999999")]
    got = [(r.user, r.item, r.rating) for r in interaction_ratings(parse_messages(_messages(spark, lines))).collect()]
    assert got == [(1007774, 310142, 2.0)]


def test_numbers_before_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("46\n",), ("46\r",), ("421565168403\n",)], "t string")
    row = df.select(parse_int("t"), parse_long("t"), parse_double("t"), epoch_key_time("t")).collect()
    assert all(v is None for r in row for v in r)


def test_whole_numbers_at_the_edges(spark):
    texts = [None, "", "+7", "-7", "007", "2147483647", "2147483648", "-2147483648", "-2147483649", " 7", "7 ", "7.0", "٧"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in rows.select("i", parse_int("t").alias("n")).orderBy("i").collect()]
    assert got == [None, None, 7, -7, 7, 2147483647, None, -2147483648, None, None, None, None, None]


def test_key_times_at_the_edges(spark):
    texts = [None, "", "420000000000", "429999999999", "42156516840", "4215651684033", "-21565168403", "42156516840٣"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in rows.select("i", F.unix_seconds(epoch_key_time("t")).alias("n")).orderBy("i").collect()]
    assert got == [None, None, 0, 9999999999, None, None, None, None]
