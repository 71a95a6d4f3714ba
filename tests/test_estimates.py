"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from geopanel.plans import county
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_distinct_units_within_five_percent(spark, name):
    folder = data_dir(name)
    got = {(r["year"], r["agglvl_code"]): r["units"]
           for r in county.approx_distinct_units(spark, folder).collect()}
    exact = dict(((y, a), n) for y, a, n in duck(folder).execute(
        "SELECT year, agglvl_code, count(DISTINCT area_fips) FROM qcew_annual GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quantile_limits_within_rank_error(spark, name):
    folder = data_dir(name)
    ind = {}
    for r in county.industry_detail_panel(spark, folder).collect():
        if r["avg_annual_pay"] is not None:
            ind.setdefault(r["year"], []).append(r["avg_annual_pay"])
    got = {(r["year"], r["class"]): r["upper"]
           for r in county.approx_quantile_breaks(spark, folder).collect()}
    assert {y for y, _ in got} == set(ind)
    for year, values in ind.items():
        values.sort()
        n = len(values)
        for c in range(5):
            upper = got[(year, c)]
            if c == 4:
                assert upper == values[-1]
                continue
            p = (n - 1) * (c + 1) / 5
            lo = values[max(0, int(p - 0.01 * n) if p - 0.01 * n >= 0 else 0)]
            hi = values[min(n - 1, int(-(-(p + 0.01 * n) // 1)))]
            assert lo <= upper <= hi
