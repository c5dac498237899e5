import datetime as dt

from pyspark.sql import functions as F

from pricegrid.operators import vintage
from pricegrid.session import new_work_path
from pricegrid.sources.current_table import CurrentTable
from pricegrid.sources.tables import INDEX_OBS_SCHEMA

D = dt.date
T = dt.datetime


def _obs(spark, rows):
    return spark.createDataFrame(rows, INDEX_OBS_SCHEMA)


ROWS = [
    # office, panel, release, code, name, month, index, pct, received
    ("A", "groups", D(2024, 2, 1), "01", "Food", D(2024, 1, 1), 100.0, 1.0, T(2024, 2, 10)),
    ("A", "groups", D(2024, 3, 1), "01", "Food", D(2024, 1, 1), 101.0, 1.0, T(2024, 3, 10)),
    ("A", "groups", D(2024, 3, 1), "01", "Food", D(2024, 1, 1), 102.0, 1.0, T(2024, 3, 12)),
    ("A", "groups", D(2024, 1, 1), "01.0", "Food", D(2024, 1, 1), 99.0, 1.0, T(2024, 4, 1)),
    ("A", "groups", D(2024, 3, 1), "01", "Food ", D(2024, 1, 1), 50.0, None, T(2024, 3, 10)),
    ("A", "groups", D(2024, 3, 1), None, "Food", D(2024, 1, 1), 1.0, None, T(2024, 3, 10)),
    ("A", "groups", D(2024, 3, 1), "01", "Food", D(2024, 2, 1), None, 0.5, T(2024, 3, 10)),
    ("A", "groups", D(2024, 3, 1), "01", "Food", D(2024, 2, 1), None, 0.5, T(2024, 3, 10)),
]


def test_current_vintage_newest_release_then_latest_arrival(spark):
    cur = {(r.name, r.date_month): (r.release_month, r.cpi_index) for r in vintage.merge_current(None, _obs(spark, ROWS)).collect()}
    assert cur == {
        ("Food", D(2024, 1, 1)): (D(2024, 3, 1), 102.0),
        ("Food ", D(2024, 1, 1)): (D(2024, 3, 1), 50.0),
        ("Food", D(2024, 2, 1)): (D(2024, 3, 1), None),
    }


def test_upserts_in_any_order_give_the_same_table(spark):
    store = CurrentTable(spark, new_work_path(spark, "test_current"))
    for part in (ROWS[3:], ROWS[:3]):
        store.upsert(_obs(spark, part), vintage.merge_current)
    store.upsert(_obs(spark, ROWS[:3]), vintage.merge_current)
    got = sorted(tuple(r) for r in store.read().select(*vintage.VINTAGE_COLS).collect())
    assert got == sorted(tuple(r) for r in vintage.merge_current(None, _obs(spark, ROWS)).collect())


def test_revisions_resends_repeats_and_late_releases(spark):
    obs = _obs(spark, ROWS)
    rev = {(r.name, r.date_month): (r.n_releases, r.first_value, r.last_value, r.change) for r in vintage.revisions(obs).collect()}
    assert rev == {("Food", D(2024, 1, 1)): (3, 99.0, 102.0, 3.0)}
    resend = [(r.release_month, r.n_versions, r.kept_value) for r in vintage.resend_conflicts(obs).collect()]
    assert resend == [(D(2024, 3, 1), 2, 102.0)]
    assert [r.copies for r in vintage.repeated_rows(obs).collect()] == [2]
    late = [(r.release_month, r.n_overtaking) for r in vintage.late_releases(obs).collect()]
    assert late == [(D(2024, 1, 1), 2)]
    cov = {r.release_month: (r.n_rows, r.n_series, r.n_null_index) for r in vintage.release_coverage(obs).collect()}
    assert cov[D(2024, 3, 1)] == (6, 2, 2)


def test_values_as_known_at_any_time(spark):
    more = [
        ("A", "groups", D(2024, 4, 1), "01", "Food", D(2024, 1, 1), 102.0, 1.0, T(2024, 4, 10)),
        ("A", "groups", D(2024, 5, 1), "01", "Food", D(2024, 1, 1), 100.0, 1.0, T(2024, 5, 10)),
    ]
    obs = _obs(spark, ROWS + more)
    spans = vintage.as_known(obs)
    food = [(r.valid_from, r.valid_to, r.cpi_index) for r in spans.filter("name = 'Food' and date_month = '2024-01-01'").orderBy("valid_from").collect()]
    times = [T(2024, 2, 10), T(2024, 3, 10), T(2024, 3, 12), T(2024, 5, 10), None]
    assert food == list(zip(times, times[1:], [100.0, 101.0, 102.0, 100.0]))
    cols = [*vintage.OBS_KEY, "cpi_index", "pct_change"]
    for day in (T(2024, 2, 1), T(2024, 3, 10), T(2024, 3, 11), T(2024, 4, 2), T(2025, 1, 1)):
        then = vintage.merge_current(None, obs.filter(obs.received_at <= day)).select(cols)
        assert sorted(map(str, vintage.known_at(spans, F.lit(day).cast("timestamp_ntz")).select(cols).collect())) == sorted(map(str, then.collect()))
