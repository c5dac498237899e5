import codecs
import tempfile
from pathlib import Path

from pricegrid.session import new_work_path
from pricegrid.sources.lookups import read_lookup_csv
from pricegrid.sources.sinks import read_csv, write_csv


def test_csv_round_trip_keeps_spaces_and_quotes(spark):
    rows = [("0999", "All items ", 'say "hi"', 1.0e7), ("07", " Transport", "a,b", 99.99999999999999)]
    df = spark.createDataFrame(rows, "code string, name string, note string, v double")
    path = new_work_path(spark, "test_csv")
    write_csv(df, path, ["code"])
    back = sorted(tuple(r) for r in read_csv(spark, path, "code string, name string, note string, v double").collect())
    assert back == sorted(rows)


def test_lookup_csv_with_bom_crlf_and_order(spark):
    text = 'code,name,short\r\n0999,"All items, total",All items\r\n12+13,Other ,Misc\r\n01,Food,Food'
    f = Path(tempfile.mkdtemp(prefix="pricegrid-test-")) / "lookup.csv"
    f.write_bytes(codecs.BOM_UTF8 + text.encode())
    got = [tuple(r) for r in read_lookup_csv(spark, str(f), ["code", "name", "short"]).orderBy("line_no").collect()]
    assert got == [("0999", "All items, total", "All items", 1), ("12+13", "Other ", "Misc", 2), ("01", "Food", "Food", 3)]
