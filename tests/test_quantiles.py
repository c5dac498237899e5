"""Approximate quantiles are values of their group whose rank lies within the allowed window."""

import math

import duckdb

from pricegrid.plans import offices, oracles, releases


def _check(rows, values_by_key, qs):
    assert rows, "no groups"
    for key, n, estimates in rows:
        values = sorted(values_by_key[key])
        assert n == len(values)
        for q, est in zip(qs, estimates):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (key, q, est)


def _con(data_dir):
    con = duckdb.connect()
    for t in ("sheet_rows", "index_obs", "group_labels", "food_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_division_index_median(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = [((r.code_good_service, r.date_month), r.n_values, [r.p50]) for r in releases.division_index_quantiles(spark, data_dir).collect()]
    sql = f"SELECT code_good_service, date_month, list(cpi_index) FROM ({oracles.LONG_DIVISIONS_SQL}) WHERE cpi_index IS NOT NULL GROUP BY ALL"
    values = {(c, d): v for c, d, v in _con(data_dir).execute(sql).fetchall()}
    _check(got, values, [0.5])


def test_office_change_deciles(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = [((r.panel, r.code, r.date_month), r.n_values, [r.p10, r.p50, r.p90]) for r in offices.obs_change_quantiles(spark, data_dir).collect()]
    sql = f"SELECT panel, code, date_month, list(pct_change) FROM ({oracles.OBS_CURRENT_VINTAGE_SQL}) WHERE pct_change IS NOT NULL GROUP BY ALL"
    values = {(p, c, d): v for p, c, d, v in _con(data_dir).execute(sql).fetchall()}
    _check(got, values, [0.1, 0.5, 0.9])
