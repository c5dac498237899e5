import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricegrid.functions import month_end, normalize_code, to_number


def _eval(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "token, expected",
    [
        ("Dec.2022", dt.date(2022, 12, 31)),
        ("Jan  2023", dt.date(2023, 1, 31)),
        ("Sept. 2023", dt.date(2023, 9, 30)),
        ("September 2023", dt.date(2023, 9, 30)),
        ("% Change Jan 2023", dt.date(2023, 1, 31)),
        ("2023-01-31 00:00:00", dt.date(2023, 1, 31)),
        ("2024-02-01", dt.date(2024, 2, 29)),
        ("2024-3", dt.date(2024, 3, 31)),
        ("03/04/2023", dt.date(2023, 3, 31)),
        ("3/2023", dt.date(2023, 3, 31)),
        (" March 2024 ", dt.date(2024, 3, 31)),
        ("MAY2021", dt.date(2021, 5, 31)),
        ("Index", None),
        ("%", None),
        ("Market 2023", None),
        ("Março 2023", None),
        ("mayé 2023", None),
        ("2023-13-01", None),
        ("2023-02-30", None),
        ("Jan 2023/Dec 2022", None),
        ("", None),
        (None, None),
        ("Jan", None),
        ("Jan 23", None),
        ("2023", None),
        ("Ave.2023", None),
    ],
)
def test_month_end(spark, token, expected):
    assert _eval(spark, month_end, [token]) == [expected]


def test_to_number(spark):
    values = ["1.5", "1e3", " 2 ", "+.5", "1.", "99.99999999999999", "-", "", "1,234", "5%", "1d", "NaN", "inf", "0x1p3", None]
    assert _eval(spark, to_number, values) == [1.5, 1000.0, 2.0, 0.5, 1.0, 99.99999999999999] + [None] * 9


def test_normalize_code(spark):
    assert _eval(spark, normalize_code, ["12.0", "0111", "12+13", "1.05", "1.00", "10.0", "0999"]) == [
        "12", "0111", "12+13", "1.05", "1.00", "10", "0999",
    ]
