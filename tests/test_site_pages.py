"""Related pages, common paths, reach and session lengths against exact versions, within the stated errors."""

import bisect
import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from footfall.operators.related import related_items
from footfall.plans import site_pages, subscriber_trends
from footfall.plans.subscribers import CLEAN_VIEWING_SQL
from footfall.plans.weblog import CLEAN_LOG_SQL
from tests.oracle import duckdb_rows


def exact_lists(pairs, k):
    users = {}
    for user, item in pairs:
        users.setdefault(item, set()).add(user)
    lists = {a: {} for a in users}
    for a, b in itertools.combinations(users, 2):
        if common := len(users[a] & users[b]):
            lists[a][b] = lists[b][a] = common / math.sqrt(len(users[a]) * len(users[b]))
    return lists, {a: sorted(own.values(), reverse=True)[:k] for a, own in lists.items()}


def good_share(made, pairs, k):
    """The share of the exact lists' length that is as good as the exact lists; every row must be exact and once."""
    similar, best = exact_lists(pairs, k)
    good, seen = 0, set()
    for item, related, similarity in made:
        assert similarity == pytest.approx(similar[item][related]) and (item, related) not in seen
        seen.add((item, related))
        good += similarity >= best[item][-1] - 1e-12
    for item in best:
        assert sum(a == item for a, _ in seen) <= len(best[item])
    return good / sum(map(len, best.values()))


def test_related_items_with_wide_users(spark):
    pick = random.Random(3)
    pairs = {(f"u{pick.randrange(150)}", f"p{int(200 * pick.random() ** 2)}") for _ in range(900)}
    pairs |= {(f"crawler{c}", f"p{k}") for c in range(3) for k in range(200) if pick.random() < 0.9}
    df = spark.createDataFrame([*pairs, (None, "p1"), ("u1", None)], "user string, item string")
    made = related_items(df, "user", "item", 10, wide=50, rarest=15).collect()
    assert good_share(made, pairs, 10) >= 0.9
    assert good_share(related_items(df, "user", "item", 10, wide=200).collect(), pairs, 10) == 1


@pytest.mark.parametrize("wide,rarest", [(200, 40), (20, 4), (3, 1)])
def test_related_items_are_exact_whatever_is_wide(spark, wide, rarest):
    pick = random.Random(7)
    pairs = {(f"u{pick.randrange(60)}", f"p{int(150 * pick.random() ** 2):03}") for _ in range(500)}
    pairs |= {(f"crawler{c}", f"p{k:03}") for c in range(6) for k in range(150) if pick.random() < 0.5}
    users = {}
    for user, item in pairs:
        users.setdefault(item, set()).add(user)
    want = set()
    for a in users:
        order = sorted((-len(users[a] & users[b]) ** 2 / len(users[b]), b) for b in users if b != a and users[a] & users[b])
        want |= {(a, b) for _, b in order[:3]}
    made = related_items(spark.createDataFrame([*pairs], "user string, item string"), "user", "item", 3, wide, rarest).collect()
    assert {(r.item, r.related) for r in made} == want and len(made) == len(want)


def test_related_pages_of_the_site(spark, small_dir):
    _, pairs = duckdb_rows(small_dir, f"SELECT DISTINCT realip, fullurl FROM ({CLEAN_LOG_SQL})")
    assert good_share(site_pages.related_pages_job(spark, small_dir).collect(), pairs, 10) >= 0.95


def test_page_scores_solve_their_equation(spark):
    pick = random.Random(11)
    pages = [f"p{k}" for k in range(30)]
    links = {(pick.choice(pages[:20]), pick.choice(pages)): pick.randint(1, 9) for _ in range(80)}
    links = {(a, b): n for (a, b), n in links.items() if a != b}
    made = {r.page: r for r in site_pages.page_scores(
        spark.createDataFrame([(p,) for p in pages], "fullurl string"),
        spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long")).collect()}
    weight = np.array([[links.get((a, b), 0) for b in pages] for a in pages], float)
    out = weight.sum(axis=1)
    step = np.where(out[:, None] > 0, weight / np.maximum(out[:, None], 1), 1 / len(pages))
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * step.T, np.full(len(pages), 0.15 / len(pages)))
    assert len(made) == len(pages) and sum(r.score for r in made.values()) == pytest.approx(1)
    for page, score, n in zip(pages, exact, weight.sum(axis=0), strict=True):
        assert made[page].score == pytest.approx(score, rel=1e-4) and made[page].links_in == n


def test_ranks_of_the_site(spark, medium_dir):
    rows = site_pages.page_rank_job(spark, medium_dir).collect()
    _, exact = duckdb_rows(medium_dir, f"""
        WITH v AS (SELECT fullurl, regexp_replace(regexp_replace(split_part(fullreferrer, '?', 1), '_[0-9]{{1,2}}.html', '.html', 'g'),
                                                  '_[0-9]+_p[0-9]+.html', '.html', 'g') AS source FROM ({CLEAN_LOG_SQL}))
        SELECT p.fullurl, count(s.fullurl) FROM (SELECT DISTINCT fullurl FROM v) p LEFT JOIN v ON v.fullurl = p.fullurl AND v.source <> p.fullurl
        LEFT JOIN (SELECT DISTINCT fullurl FROM v) s ON s.fullurl = v.source GROUP BY 1""")
    assert {r.fullurl: r.links_in for r in rows} == dict(exact) and any(n for _, n in exact)
    least = min(r.score for r in rows)
    assert sum(r.score for r in rows) == pytest.approx(1)
    assert all(r.score == pytest.approx(least) for r in rows if not r.links_in)


def follows(views, path):
    """Whether the path can be taken at strictly increasing times."""
    now = -1
    for page in path:
        now = min((t for t, p in views if p == page and t > now), default=None)
        if now is None:
            return False
    return True


def test_paths_in_strict_order_of_time(spark):
    pick = random.Random(8)
    views = {v: [(pick.randrange(5), pick.choice("abc")) for _ in range(pick.randint(1, 6))] for v in range(12)}
    rows = [(str(v), p, dt.datetime(2020, 1, 1, t, tzinfo=dt.timezone.utc)) for v, own in views.items() for t, p in own] * 2
    made = {tuple(r.path): (r.n_visitors, r.support) for r in site_pages.frequent_paths(
        spark.createDataFrame(rows, "realip string, fullurl string, timestamps timestamp"), 0.3).collect()}
    expected = {}
    for path in itertools.chain(*(itertools.product("abc", repeat=n) for n in range(2, 6))):
        n = sum(follows(own, path) for own in views.values())
        if n >= 0.3 * len(views):
            expected[path] = (n, n / len(views))
    assert made == expected and any(len(path) > 2 for path in made)


def test_paths_of_the_site(spark, medium_dir):
    rows = site_pages.frequent_page_paths(spark, medium_dir).collect()
    assert rows and all(r.support >= 0.02 and len(r.path) >= 2 for r in rows)
    known = {tuple(r.path): r.n_visitors for r in rows}
    for path, n in known.items():
        for k in range(len(path)):
            assert len(path) == 2 or known[path[:k] + path[k + 1 :]] >= n


def test_reach_of_any_range_and_of_a_new_day(spark, medium_dir):
    made = {(r.day, r.days): (r.views, r.visitors) for r in site_pages.visitor_reach_job(spark, medium_dir, "reach_test").collect()}
    _, exact = duckdb_rows(medium_dir, """
        SELECT d.day, n.days, count(*), count(DISTINCT realip)
        FROM (SELECT DISTINCT CAST(timestamps AS DATE) AS day FROM visit_log) d, (SELECT unnest([1, 7, 30]) AS days) n, visit_log v
        WHERE CAST(v.timestamps AS DATE) BETWEEN d.day - n.days + 1 AND d.day GROUP BY ALL""")
    assert len(made) == len(exact)
    for day, days, views, visitors in exact:
        assert made[day, days][0] == views and abs(made[day, days][1] - visitors) <= max(1, 0.05 * visitors)
    last = max(day for day, _ in made)
    again = site_pages.visitor_reach_job(spark, medium_dir, "reach_test", since=last).collect()
    assert {(r.day, r.days): (r.views, r.visitors) for r in again} == made


def test_session_lengths_within_one_percent_of_ranks(spark, medium_dir):
    _, rows = duckdb_rows(medium_dir, f"SELECT station_name, list(duration ORDER BY duration) FROM ({CLEAN_VIEWING_SQL}) GROUP BY 1")
    made = {r.station_name: r for r in subscriber_trends.channel_duration_quantiles(spark, medium_dir).collect()}
    assert len(made) == len(rows)
    for channel, lengths in rows:
        r, n = made[channel], len(lengths)
        assert r.n_sessions == n
        for value, share in zip((r.p25, r.p50, r.p75, r.p95), (0.25, 0.5, 0.75, 0.95), strict=True):
            assert value in lengths and bisect.bisect_left(lengths, value) <= (share + 0.01) * n
            assert bisect.bisect_right(lengths, value) >= (share - 0.01) * n
