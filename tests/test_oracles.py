"""Every job that has an SQL statement of its result agrees with DuckDB, value for value."""

import pytest

from pricegrid.plans import offices, oracles, releases, workbooks
from tests.compare import differences, duckdb_rows

JOBS = {
    name: getattr(module, name)
    for name in oracles.ORACLE_SQL
    for module in (releases, offices, workbooks)
    if hasattr(module, name) and callable(getattr(module, name))
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} folder")
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(data_dir, oracles.ORACLE_SQL[name], df.columns)
    only_spark, only_oracle = differences(rows, expected)
    assert not only_spark and not only_oracle, f"{name}: spark-only {only_spark} oracle-only {only_oracle}"
