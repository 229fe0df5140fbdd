"""Live carts and visits of the shop: state per shopper that survives restarts and takes late events.

Both streams keep what may still change in the state store, under the same watermark as the other live metrics. They
write a row as soon as there is something to say and again when it changes, so the latest row of each key is the
result so far, and after the last message it is the result of the same work in batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.plans.shop import PARSED_SQL, PURCHASE
from footfall.streaming.shop_stream import keyed_stream

CART = "cart"
#: Seconds within which a purchase pays for a cart event, and of idleness within one visit.
PAID_WITHIN, IDLE = 3600, 1800
#: A time after all others, for carts without a purchase so far.
NEVER = 1 << 62

#: Shoppers are followed in so many groups, as a call and a state for each of them would take most of the time.
GROUPS = 512

L, D, S, B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _seconds(events: DataFrame) -> DataFrame:
    """Events with their time also in whole seconds, which is how exact the messages give it."""
    return events.withColumn("at", F.unix_seconds("event_time"))


def _group(*keys: str) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).alias("group")


def _values(rows: pd.DataFrame, *names: str) -> Iterator[tuple]:
    """Rows as tuples, with None for a missing value."""
    columns = (rows[name].astype(object).where(rows[name].notna(), None).tolist() for name in names)
    return zip(*columns, strict=True)


# ---------------------------------------------------------------- carts

CART_ROWS = _schema(seq=L, tel=S, goods_no=S, price=D, cart_at=L, paid_at=L, settled=B)
CART_STATE = _schema(
    carts=T.ArrayType(_schema(tel=S, goods_no=S, seq=L, price=D, cart_at=L, paid_at=L)),
    purchases=T.ArrayType(_schema(tel=S, goods_no=S, at=L)))


def cart_outcomes(events: DataFrame) -> DataFrame:
    """Each cart event with the first purchase of the same goods by the same shopper within the hour after it.

    A cart event comes out when it arrives, when an earlier purchase than known so far turns up, and once more with
    ``settled`` when no purchase can change it any longer: an unpaid cart is then reported. Times are in seconds.
    """
    kept = F.col("action").contains(CART) | F.col("action").contains(PURCHASE)
    return (_seconds(events).filter(kept).withColumn("cart", F.col("action").contains(CART))
            .withColumn("buy", F.col("action").contains(PURCHASE))
            .select("tel", "goods_no", "seq", "price", "at", "cart", "buy", "event_time", _group("tel", "goods_no"))
            .groupBy("group")
            .applyInPandasWithState(_follow_carts, CART_ROWS, CART_STATE, "update", GroupStateTimeout.EventTimeTimeout))


def _follow_carts(_: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # by shopper and goods
    carts, bought = defaultdict(list), defaultdict(set)
    told = {}
    if state.exists:
        waiting, purchases = state.get
        for tel, goods, seq, cost, at, paid in waiting:
            carts[tel, goods].append((seq, cost, at, paid))
            told[seq] = paid
        for tel, goods, at in purchases:
            bought[tel, goods].add(at)
    if not state.hasTimedOut:
        for rows in batches:
            for tel, goods, seq, cost, at, cart, buy in _values(rows, "tel", "goods_no", "seq", "price", "at", "cart", "buy"):
                if cart:
                    carts[tel, goods].append((seq, cost, at, NEVER))
                if buy:
                    bought[tel, goods].add(at)
    now = state.getCurrentWatermarkMs() / 1000
    out, left = [], []
    for key, own in carts.items():
        times = sorted(bought.get(key, ()))
        for seq, cost, at, paid in own:
            k = bisect_left(times, at)
            if k < len(times) and times[k] <= at + PAID_WITHIN:
                paid = min(paid, times[k])
            # no purchase from here on can be an earlier one
            settled = min(paid, at + PAID_WITHIN) < now
            if settled or told.get(seq) != paid:
                out.append((seq, *key, cost, at, paid if paid < NEVER else None, settled))
            if not settled:
                left.append((*key, seq, cost, at, paid))
    purchases = [(*key, at) for key, times in bought.items() for at in times if at >= now]
    if left or purchases:
        state.update((left, purchases))
        wake = min([*(min(paid, at + PAID_WITHIN) for *_, at, paid in left), *(at for *_, at in purchases)])
        state.setTimeoutTimestamp(int(max(wake, now) * 1000) + 1)
    elif state.exists:
        state.remove()
    if out:
        made = pd.DataFrame(out, columns=CART_ROWS.names)
        yield made.astype({"price": "float64", "paid_at": "Int64"})


def shop_cart_stream_job(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every cart event with the time of the purchase that paid for it within an hour, NULL if none did."""
    rows = keyed_stream(spark, source_dir, "shop_carts", cart_outcomes, ["seq"], CART_ROWS, max_files_per_trigger)
    return rows.select("seq", "tel", "goods_no", "price", F.timestamp_seconds("cart_at").alias("cart_time"),
                       F.timestamp_seconds("paid_at").alias("paid_time"))


SHOP_CARTS_SQL = f"""
SELECT c.seq, c.tel, c.goods_no, c.price, c.event_time AS cart_time, min(b.event_time) AS paid_time
FROM ({PARSED_SQL}) c LEFT JOIN ({PARSED_SQL}) b ON contains(b.action, 'buy') AND b.tel = c.tel AND b.goods_no = c.goods_no
     AND b.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR
WHERE contains(c.action, 'cart') AND c.event_time IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- visits

VISIT_ROWS = _schema(tel=S, start=L, end=L, n_events=L, n_goods=L, spent=D)
VISIT_STATE = _schema(visits=T.ArrayType(_schema(tel=S, start=L, end=L, n_events=L, goods=T.ArrayType(S), spent=D)))


def shopper_visits(events: DataFrame) -> DataFrame:
    """Visits of each shopper: events of which none comes more than 30 minutes after the one before.

    A late event can join two visits into one or begin one earlier; the start that no longer begins a visit then
    comes out with ``n_events`` 0. A visit leaves the state when no event can reach it any more. Times are in seconds.
    """
    return (_seconds(events).withColumn("paid", F.when(F.col("action").contains(PURCHASE), F.col("price")))
            .select("tel", "at", "goods_no", "paid", "event_time", _group("tel")).groupBy("group")
            .applyInPandasWithState(_follow_visits, VISIT_ROWS, VISIT_STATE, "update", GroupStateTimeout.EventTimeTimeout))


def _follow_visits(_: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = defaultdict(list)
    if state.exists:
        for tel, a, b, n, goods, spent in state.get[0]:
            before[tel].append((a, b, n, frozenset(goods), spent))
    pieces = defaultdict(list, {tel: list(visits) for tel, visits in before.items()})
    if not state.hasTimedOut:
        for rows in batches:
            for tel, at, goods, paid in _values(rows, "tel", "at", "goods_no", "paid"):
                pieces[tel].append((at, at, 1, () if goods is None else (goods,), paid or 0.0))
    now = state.getCurrentWatermarkMs() / 1000
    out, left = [], []
    for tel, own in pieces.items():
        visits = _joined(own)
        known, starts = set(before.get(tel, ())), {visit[0] for visit in visits}
        out += [(tel, a, b, n, len(goods), spent) for a, b, n, goods, spent in visits if (a, b, n, goods, spent) not in known]
        out += [(tel, a, a, 0, 0, 0.0) for a, *_ in known if a not in starts]
        left += [(tel, a, b, n, sorted(goods), spent) for a, b, n, goods, spent in visits if b + IDLE >= now]
    if left:
        state.update((left,))
        state.setTimeoutTimestamp(int(max(min(visit[2] for visit in left) + IDLE, now) * 1000) + 1)
    elif state.exists:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=VISIT_ROWS.names)


def _joined(pieces: list[tuple]) -> list[tuple]:
    """One shopper's visits from events and earlier visits: ``start, end, n_events, goods, spent``."""
    visits: list[list] = []
    for start, end, n, goods, spent in sorted(pieces, key=lambda piece: piece[:2]):
        if visits and start - visits[-1][1] <= IDLE:
            last = visits[-1]
            last[1] = max(last[1], end)
            last[2] += n
            last[3].update(goods)
            last[4] += spent
        else:
            visits.append([start, end, n, set(goods), spent])
    return [(a, b, n, frozenset(goods), spent) for a, b, n, goods, spent in visits]


def stream_shop_visits(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each shopper's visits with the number of events and goods, and the money spent."""
    rows = keyed_stream(spark, source_dir, "shop_visits", shopper_visits, ["tel", "start"], VISIT_ROWS, max_files_per_trigger)
    return rows.filter("n_events > 0").select(
        "tel", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"),
        "n_events", "n_goods", "spent")


SHOP_VISITS_SQL = f"""
WITH e AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS first
           FROM ({PARSED_SQL}) WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY tel ORDER BY event_time)),
v AS (SELECT *, sum(first::INT) OVER (PARTITION BY tel ORDER BY event_time) AS visit FROM e)
SELECT tel, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_events, count(DISTINCT goods_no) AS n_goods,
       coalesce(sum(price) FILTER (WHERE contains(action, 'buy')), 0) AS spent
FROM v GROUP BY tel, visit
"""
