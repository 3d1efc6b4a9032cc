"""Approximate jobs stay within their stated error bounds of exact answers computed by DuckDB."""

import bisect

from courierflow.plans import profiling
from tests.helpers import duck, tables_dir


def _rank_ok(values_sorted, v, q, n, tol):
    lo = bisect.bisect_left(values_sorted, v)
    hi = bisect.bisect_right(values_sorted, v)
    assert hi > lo, f"{v} is not one of the group's values"
    target = q * n
    # any rank the value occupies (1-based lo+1 .. hi) must be within tol*n of q*n
    return min(abs(r - target) for r in (lo + 1, hi)) <= tol * n + 1 or lo + 1 <= target <= hi


def test_approx_duration_quantiles(spark):
    td = tables_dir("sf0.01")
    got = profiling.approx_duration_quantiles_job(spark, td).collect()
    con = duck(td)
    rows = con.sql("""SELECT market_id, list(d ORDER BY d) FROM (
        SELECT market_id, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS d
        FROM (SELECT DISTINCT * FROM deliveries) WHERE market_id IS NOT NULL) WHERE d >= 0 GROUP BY 1""").fetchall()
    exact = dict(rows)
    assert {r["market_id"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["market_id"]]
        assert r["n"] == len(vals)
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(vals, r[name], q, len(vals), 0.01), (r, name)


def test_approx_distinct_stores(spark):
    td = tables_dir("sf0.01")
    got = {(r["market_id"], r["week_start"].isoformat(sep=" ")): r for r in profiling.approx_distinct_stores_job(spark, td).collect()}
    con = duck(td)
    exact = con.sql("""SELECT market_id, strftime(date_trunc('week', created_at), '%Y-%m-%d %H:%M:%S') AS w,
        count(DISTINCT delivery_id), count(DISTINCT store_id), count(DISTINCT store_primary_category)
        FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for m, w, n, s, c in exact:
        r = got[(m, w)]
        assert r["n_orders"] == n
        for approx, true in [(r["approx_stores"], s), (r["approx_categories"], c)]:
            if true < 100:
                assert approx == true
            else:
                assert abs(approx - true) <= 0.05 * true


def test_snapshot_freshness(spark):
    td = tables_dir("sf0.01")
    got = profiling.snapshot_freshness_by_market_job(spark, td).collect()
    con = duck(td)
    rows = con.sql("""SELECT market_id, observed_at::DATE AS day, list(delay ORDER BY delay), count_if(delay > 300), max(delay)
        FROM (SELECT market_id, observed_at, date_diff('microsecond', observed_at, received_at) / 1e6 AS delay
              FROM (SELECT DISTINCT * FROM market_snapshots) WHERE market_id IS NOT NULL) GROUP BY 1, 2""").fetchall()
    exact = {(m, d): (vals, late, mx) for m, d, vals, late, mx in rows}
    assert len(got) == len(exact)
    for r in got:
        vals, late, mx = exact[(r["market_id"], r["day"])]
        assert r["n"] == len(vals) and r["n_late"] == late and r["max_delay"] == mx
        assert _rank_ok(vals, r["p50_delay"], 0.5, len(vals), 0.01)
        assert _rank_ok(vals, r["p99_delay"], 0.99, len(vals), 0.01)


def test_distinct_count_includes_empty_text(spark):
    from courierflow.operators.profile import approx_distinct

    assert spark.createDataFrame([("",), ("a",), (None,), ("a",)], "s string").select(approx_distinct("s")).first()[0] == 2
