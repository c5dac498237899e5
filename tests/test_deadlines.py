"""Alerts of a stream that is stopped and restarted equal what all files together say."""

import datetime as dt
import random

from pricegrid.layouts import GROUPS
from pricegrid.session import new_work_path
from pricegrid.streaming import deadlines
from tests.xlsx_maker import make_workbook


def plain(files):
    now = max(f[1] for f in files)
    found = set()
    after = lambda day, n: dt.date(day.year + (day.month - 1 + n) // 12, (day.month - 1 + n) % 12 + 1, 1)
    for office in {f[4] for f in files}:
        own = [f for f in files if f[4] == office and f[5]]
        month, last = (f(x[5] for x in own) for f in (min, max))
        while month <= after(last, 1):
            due = after(month, 2)
            came = min((f[1] for f in own if f[5] == month and len(f[3]) > 9), default=None)
            midnight = dt.datetime.combine(due, dt.time())
            if now >= midnight and (came is None or came >= midnight):
                found.add((office, month, due, came))
            month = after(month, 1)
    return found


def test_alerts_after_restarts(spark):
    random.seed(3)
    good, bad = make_workbook({GROUPS.sheet: {6: {0: ("inline", "0999")}}}), b"damaged"
    files = []
    for office in "abcde":
        for i in range(9):
            if office == "e" and i > 3:
                break
            month = dt.date(2023 + (8 + i) // 12, (8 + i) % 12 + 1, 1)
            for _ in range(random.choice([0, 1, 1, 1, 2])):
                at = dt.datetime.combine(month, dt.time()) + dt.timedelta(days=random.choice([20, 40, 58, 64, 90]), seconds=random.randrange(99999))
                files.append((f"{office}{len(files)}", at, 1, bytearray(random.choice([good, good, bad])), office, month))
    # One file comes at the very moment another release is due.
    files.append(("last", dt.datetime(2024, 8, 1), 1, bytearray(good), "a", dt.date(2024, 6, 1)))
    files.append(("unnamed", dt.datetime(2024, 1, 1), 1, bytearray(good), "b", None))
    want = plain(files)
    assert len(want) > 8 and any(w[3] for w in want)
    for shuffled in (False, True):
        files.sort(key=lambda f: random.random() if shuffled else f[1])
        root = new_work_path(spark, "test_deadlines")
        for at in range(0, len(files), 12):
            spark.createDataFrame(files[at : at + 12], deadlines.ARRIVALS_SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/landing")
            stream = spark.readStream.schema(deadlines.ARRIVALS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
            deadlines.watch_releases(stream, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        assert {tuple(r) for r in deadlines.read_alerts(spark, f"{root}/alerts").collect()} == want
