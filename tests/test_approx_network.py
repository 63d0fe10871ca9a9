"""Approximate aggregates and graph jobs against brute-force computations."""

import math
from collections import defaultdict, deque

import numpy as np
import pytest

from aerolith.plans import approx, network
from tests.helpers import data_dir, duckdb_result

SCALES = ["sf0.001", "odd"]

LATEST_FLOWN = """
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\\s+|\\s+$', '', 'g'))) AS status
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
)
SELECT * FROM latest WHERE status = 'REALIZADO'
"""


@pytest.mark.parametrize("scale", SCALES)
def test_delay_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    delays = duckdb_result(folder, f"""
        WITH f AS ({LATEST_FLOWN})
        SELECT airline_icao, date_diff('minute', scheduled_departure, departed_at) AS delay
        FROM f WHERE departed_at IS NOT NULL""")
    by_airline = {k: np.sort(g["delay"].to_numpy()) for k, g in delays.groupby("airline_icao")}
    got = approx.delay_quantiles_approx_job(spark, folder).toPandas()
    assert len(got) == len(by_airline)
    for row in got.itertuples():
        values = by_airline[row.airline_icao]
        n = len(values)
        assert row.measured == n
        for q, est in ((0.5, row.p50_delay_min), (0.9, row.p90_delay_min)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a delay value of {row.airline_icao}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_routes_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = duckdb_result(folder, """
        WITH f AS (SELECT * FROM flight_records
                   WHERE airline_icao IS NOT NULL AND origin_icao IS NOT NULL AND dest_icao IS NOT NULL),
        e AS (SELECT airline_icao, origin_icao AS a FROM f UNION ALL SELECT airline_icao, dest_icao FROM f)
        SELECT r.airline_icao, r.routes, a.airports FROM
          (SELECT airline_icao, count(DISTINCT (origin_icao, dest_icao)) AS routes FROM f GROUP BY 1) r
          JOIN (SELECT airline_icao, count(DISTINCT a) AS airports FROM e GROUP BY 1) a USING (airline_icao)""")
    truth = {r.airline_icao: (r.routes, r.airports) for r in exact.itertuples()}
    got = approx.distinct_routes_approx_job(spark, folder).collect()
    assert len(got) == len(truth)
    for row in got:
        for est, true in zip((row.approx_routes, row.approx_airports), truth[row.airline_icao]):
            if true <= 10:
                assert est == true
            else:
                assert abs(est - true) <= round(0.05 * true)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    folder = data_dir(scale)
    counts = duckdb_result(folder, """
        SELECT origin_icao, dest_icao, count(*) AS c FROM flight_records
        WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL GROUP BY 1, 2""")
    n = counts["c"].sum()
    exact = {(r.origin_icao, r.dest_icao): r.c for r in counts.itertuples()}
    got = {(r.origin_icao, r.dest_icao): r for r in approx.heavy_route_hitters_job(spark, folder).collect()}
    for route, c in exact.items():
        if c >= 0.005 * n:
            assert route in got
        if c < 0.004 * n:
            assert route not in got
    for route, row in got.items():
        assert abs(row.est_flights - exact[route]) <= 0.001 * n
        assert math.isclose(row.share, row.est_flights / n)


def _flown_edges(folder):
    return duckdb_result(folder, f"""
        WITH f AS ({LATEST_FLOWN})
        SELECT origin_icao, dest_icao FROM f""")


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_power_iteration(spark, scale):
    folder = data_dir(scale)
    legs = _flown_edges(folder)
    nodes = sorted(set(legs["origin_icao"].dropna()) | set(legs["dest_icao"].dropna()))
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in zip(legs["origin_icao"], legs["dest_icao"]):
        if o is not None and d is not None and o == o and d == d and o != d:
            w[index[o], index[d]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = pr[out == 0].sum()
        share = np.divide(pr, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (w.T @ share) + 0.85 * dangling / n
        if np.abs(new - pr).max() < 1e-15:
            pr = new
            break
        pr = new
    got = {r.airport_icao: r.pagerank for r in network.airport_pagerank_job(spark, folder).collect()}
    assert len(got) == n
    for code, value in got.items():
        assert math.isclose(value, pr[index[code]], rel_tol=1e-4)


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    folder = data_dir(scale)
    legs = _flown_edges(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in zip(legs["origin_icao"], legs["dest_icao"]):
        for c in (o, d):
            if isinstance(c, str):
                parent.setdefault(c, c)
        if isinstance(o, str) and isinstance(d, str):
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.airport_icao: (r.component, r.size) for r in network.airport_components_job(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_hops_match_bfs(spark, scale):
    folder = data_dir(scale)
    legs = _flown_edges(folder)
    adj = defaultdict(set)
    out_count = defaultdict(int)
    for o, d in zip(legs["origin_icao"], legs["dest_icao"]):
        if isinstance(o, str) and isinstance(d, str):
            adj[o].add(d)
            out_count[o] += 1
    source = sorted(out_count.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    rows = network.min_hops_from_hub_job(spark, folder).collect()
    assert {r.source for r in rows} == {source}
    assert {r.airport_icao: r.hops for r in rows} == dist
