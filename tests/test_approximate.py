"""Approximate reports stay within their stated error of exact brute-force answers.

Exact answers are computed by DuckDB over the same Parquet tables:
distinct counts by ``count(DISTINCT ...)`` and ranks from the fully
sorted values of each date.
"""

import bisect

import duckdb
import pytest

from deliverlens import jobs
from deliverlens.plans.oracle import register_views

VALID = "order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')"


def exact(folder, sql):
    con = duckdb.connect()
    register_views(con, folder)
    rows = con.sql(sql).fetchall()
    con.close()
    return rows


def close_count(got, want):
    return abs(got - want) <= (2 if want < 40 else 0.05 * want)


def rank_ok(values, got, q, n):
    """``got`` has a rank among the sorted ``values`` within 1% of ``n`` of ``q * n``."""
    lo = bisect.bisect_left(values, got - 1e-6)
    hi = bisect.bisect_right(values, got + 1e-6)
    target = q * n
    return hi > lo and lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_active_users(spark, folder):
    got = {r["date"]: (r["active_users"], r["paying_users"]) for r in jobs.approx_daily_active_users(spark, folder).collect()}
    want = {
        d: (a, p)
        for d, a, p in exact(
            folder,
            f"""SELECT CAST(time AS DATE) d, count(DISTINCT user_id),
                   count(DISTINCT CASE WHEN action = 'create_order' AND {VALID} THEN user_id END)
                FROM user_actions GROUP BY 1""",
        )
    }
    assert set(got) == set(want)
    for d, (a, p) in want.items():
        assert close_count(got[d][0], a) and close_count(got[d][1], p), d


def test_campaign_reach(spark, folder):
    got = {(r["ads_campaign"], r["date"]): r["active_members"] for r in jobs.approx_campaign_reach(spark, folder).collect()}
    want = dict(
        ((c, d), n)
        for c, d, n in exact(
            folder,
            """SELECT m.ads_campaign, CAST(a.time AS DATE), count(DISTINCT a.user_id)
               FROM user_actions a JOIN (SELECT DISTINCT user_id, ads_campaign FROM campaign_users) m USING (user_id)
               GROUP BY 1, 2""",
        )
    )
    assert set(got) == set(want)
    assert all(close_count(got[k], n) for k, n in want.items())


def test_delivery_minutes_quantiles(spark, folder):
    rows = exact(
        folder,
        f"""WITH s AS (
              SELECT order_id,
                     min(CASE WHEN action = 'accept_order' THEN time END) a,
                     max(CASE WHEN action = 'deliver_order' THEN time END) d
              FROM courier_actions GROUP BY order_id)
            SELECT CAST(a AS DATE), epoch_us(d) / 60e6 - epoch_us(a) / 60e6
            FROM s WHERE a IS NOT NULL AND d IS NOT NULL AND {VALID}""",
    )
    by_date = {}
    for d, m in rows:
        by_date.setdefault(d, []).append(m)
    got = jobs.approx_delivery_minutes_quantiles(spark, folder).collect()
    assert {r["date"] for r in got} == set(by_date)
    for r in got:
        values = sorted(by_date[r["date"]])
        assert r["orders"] == len(values)
        assert rank_ok(values, r["p50_minutes"], 0.5, len(values))
        assert rank_ok(values, r["p90_minutes"], 0.9, len(values))


def test_order_value_quantiles(spark, folder):
    rows = exact(
        folder,
        f"""WITH e AS (SELECT order_id, creation_time, unnest(product_ids) AS product_id FROM delivery_orders WHERE {VALID})
            SELECT CAST(creation_time AS DATE), order_id, CAST(sum(p.price) AS DOUBLE)
            FROM e JOIN products p USING (product_id) WHERE p.price IS NOT NULL GROUP BY 1, 2""",
    )
    by_date = {}
    for d, _, v in rows:
        by_date.setdefault(d, []).append(v)
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r["date"] for r in got} == set(by_date)
    for r in got:
        values = sorted(by_date[r["date"]])
        assert r["orders"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert rank_ok(values, r[col], q, len(values)), (r["date"], col)


def test_top_products(spark, folder):
    units = dict(
        exact(
            folder,
            f"""SELECT product_id, count(*) FROM
                  (SELECT unnest(product_ids) AS product_id FROM delivery_orders WHERE {VALID}) GROUP BY 1""",
        )
    )
    total = sum(units.values())
    got = jobs.approx_top_products(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len(got) == min(50, len(units))
    listed = {r["product_id"] for r in got}
    assert all(p in listed for p, u in units.items() if u > 0.01 * total)
    kth = sorted(units.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert abs(r["units"] - units[r["product_id"]]) <= 0.001 * total
        assert units[r["product_id"]] >= kth - 0.001 * total
