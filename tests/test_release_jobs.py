"""Jobs over uploaded workbooks agree with the SQL statements applied to the decoded rows."""

import duckdb
import pyarrow as pa
import pytest

from pricegrid.plans import oracles, workbooks
from tests.compare import differences

CASES = {
    "release_long_divisions": oracles.LONG_DIVISIONS_SQL,
    "release_long_groups": oracles.LONG_GROUPS_SQL,
    "release_long_foods": oracles.LONG_FOODS_SQL,
    "release_wide_groups": oracles.WIDE_GROUPS_SQL,
    "release_wide_foods": oracles.WIDE_FOODS_SQL,
}


@pytest.fixture(scope="module")
def decoded(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = workbooks.workbook_ingest(spark, data_dir).collect()
    table = pa.table(
        {
            "source": [r.source for r in rows],
            "sheet": [r.sheet for r in rows],
            "row_idx": pa.array([r.row_idx for r in rows], pa.int32()),
            "cells": pa.array([list(r.cells) for r in rows], pa.list_(pa.string())),
        }
    )
    return data_dir, table


@pytest.mark.parametrize("name", sorted(CASES))
def test_release_job_matches_sql_on_decoded_rows(spark, decoded, name):
    data_dir, table = decoded
    df = getattr(workbooks, name)(spark, data_dir)
    con = duckdb.connect()
    con.register("sheet_rows", table)
    for t in ("group_labels", "food_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({CASES[name]}) q").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert got, name
    only_spark, only_sql = differences(got, expected)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
