import datetime as dt
import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.operators.weights import lightest_mix, total_weights


def plain(gaps):
    """The least error over every choice of groups that get a weight."""
    best = np.diag(gaps).min()
    for size in range(2, len(gaps) + 1):
        for chosen in combinations(range(len(gaps)), size):
            own = gaps[np.ix_(chosen, chosen)]
            solved = np.linalg.lstsq(np.block([[own, -np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]]), np.eye(size + 1)[-1], rcond=None)[0][:-1]
            if (solved >= -1e-9).all() and abs(solved.sum() - 1) < 1e-6:
                best = min(best, solved @ own @ solved)
    return max(best, 0)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**9), st.integers(1, 6), st.integers(1, 12))
def test_no_weights_do_better(seed, groups, months):
    rng = np.random.default_rng(seed)
    rows = rng.normal(rng.normal(size=groups) * 3, 5, (months, groups)).round(1)
    gaps = rows.T @ rows
    weights = lightest_mix(gaps)
    assert (weights >= 0).all() and abs(weights.sum() - 1) < 1e-9
    error = lambda e: (max(e, 0) / months) ** 0.5
    assert error(weights @ gaps @ weights) <= error(plain(gaps)) + 1e-3


def test_equal_and_perfect_groups():
    assert lightest_mix(np.zeros((3, 3))).sum() == 1
    assert lightest_mix(np.ones((4, 4)) * 7).sum() == 1


def test_weights_of_made_up_offices(spark):
    random.seed(8)
    true = {"a": 0.5, "b": 0.3, "c": 0.2, "d": 0.0}
    rows = []
    for office, n in (("x", 30), ("y", 3), ("z", 5)):
        for i in range(n):
            month = dt.date(2020 + i // 12, i % 12 + 1, 1)
            index = {c: random.uniform(80, 140) for c in true}
            index["all"] = sum(w * index[c] for c, w in true.items())
            if office == "z":
                index["b"] = None
            rows += [(office, c, month, v) for c, v in index.items()]
        rows.append((office, "all", dt.date(2030, 1, 1), 100.0))
    months = spark.createDataFrame(rows, "office string, code string, date_month date, cpi_index double")
    found = total_weights(months, ["office"], "all", list(true)).collect()
    assert sorted({(r.office, r.n_months) for r in found}) == [("x", 30), ("y", 3)]
    assert all(abs(r.weight - true[r.code]) < 1e-4 for r in found if r.office == "x")
    assert all(r.rmse < 0.01 for r in found)
