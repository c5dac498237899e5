import math
import random

from pricegrid.operators import sketches
from pricegrid.plans import offices, oracles
from pricegrid.session import new_work_path
from tests.compare import duckdb_rows


def test_quantiles_over_deliveries(spark):
    random.seed(1)
    table = new_work_path(spark, "test_sketches")
    values = {"a": [random.gauss(100, 9) for _ in range(30_000)], "b": [float(i % 7) for i in range(40)], "c": [3.5]}
    rows = [(k, v) for k, own in values.items() for v in own] + [("a", None), ("d", None)]
    random.shuffle(rows)
    for days in ((0, 1), (2, 3), (1,)):
        some = [(i % 4, *row) for i, row in enumerate(rows) if i % 4 in days]
        sketches.add_deliveries(spark.createDataFrame(some, "day int, code string, x double"), "day", ["code"], "x", table)
    found = {r.code: r for r in sketches.quantiles(spark, table, ["code"], [0.1, 0.5, 0.9]).collect()}
    assert set(found) == set(values)
    for code, own in values.items():
        own.sort()
        assert (found[code].n_values, found[code].least, found[code].greatest) == (len(own), own[0], own[-1])
        for q, x in zip([0.1, 0.5, 0.9], found[code].quantiles, strict=True):
            ranks = [i for i, v in enumerate(own, 1) if v == x]
            assert ranks and min(abs(r - math.ceil(q * len(own))) for r in ranks) <= 0.01 * len(own) + 1


def test_first_changes(spark, data_root):
    found = offices.first_change_quantiles(spark, str(data_root / "sf0.01")).collect()
    sql = f"SELECT panel, code, list(change) FROM ({oracles.FIRST_CHANGES_SQL}) GROUP BY ALL"
    first = {(panel, code): sorted(own) for panel, code, own in duckdb_rows(str(data_root / "sf0.01"), sql, ["*"])}
    assert {(r.panel, r.code): (r.n_values, r.least, r.greatest) for r in found} == {k: (len(v), v[0], v[-1]) for k, v in first.items()}
    assert all(abs(first[r.panel, r.code].index(r.p50) + 1 - math.ceil(r.n_values / 2)) <= 0.01 * r.n_values + 1 for r in found)
