import datetime as dt
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.operators.phases import best_split, phases


def plain(values):
    """The best of all splits, each one tried; costs are rounded so that equal ones compare as such."""
    n = len(values)
    price = 2 * np.var(values) * np.log(n)
    tried = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = np.split(np.array(values, float), cuts)
            cost = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
            tried.append((round(cost, 7), len(parts), [-len(p) for p in parts], [0, *cuts]))
    return min(tried)[-1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=9))
def test_best_of_all_splits(values):
    assert best_split(values) == plain(values)


def test_equal_values_are_one_phase():
    assert best_split([0.1] * 50) == [0]
    assert best_split([0.1] * 20 + [0.7] * 20) == [0, 20]


def test_phases_of_series(spark):
    month = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1)
    rows = [("a", month(i), 0.2 if i < 14 else 1.5) for i in range(24) if i != 5] + [("a", month(5), None), ("b", month(3), 2.0), ("c", month(1), None)]
    found = phases(spark.createDataFrame(rows, "name string, date_month date, x double"), ["name"], "date_month", "x").collect()
    got = sorted((r.name, r.phase, r.first_month, r.last_month, r.n_months, round(r.mean_change, 9)) for r in found)
    assert got == [("a", 1, month(0), month(13), 13, 0.2), ("a", 2, month(14), month(23), 10, 1.5), ("b", 1, month(3), month(3), 1, 2.0)]
