from pricegrid.plans import releases
from pricegrid.session import new_work_path
from pricegrid.sources import tables
from pricegrid.sources.lookups import read_lookup_csv, write_lookup_csv
from tests.compare import duckdb_rows

COLUMNS = ["code", "name", "short"]


def test_every_value_returns_unchanged(spark):
    rows = [("007", " Tea, green ", 'The "best"', 2), ("01", "line\nbreak\r\nand more", "", 1), ("0111", "Müsli\t", "x;y", 3), ("1.0", "'", "NaN", 3)]
    labels = spark.createDataFrame(rows, "code string, name string, short string, line_no int")
    for mark in (True, False):
        path = new_work_path(spark, "labels") + ".csv"
        write_lookup_csv(labels, path, COLUMNS, byte_order_mark=mark)
        content = open(path, "rb").read()
        assert content.startswith(b"\xef\xbb\xbf" * mark + b"code,name,short\r\n01,") and content.endswith(b"\r\n1.0,',NaN")
        back = read_lookup_csv(spark, path, COLUMNS).orderBy("line_no").collect()
        assert [tuple(r) for r in back] == [(*r[:3], i) for i, r in enumerate(sorted(rows, key=lambda r: (r[3], r[0])), 1)]


SQL = """
SELECT 'groups' AS lookup, line_no AS position, code_good_service AS code, name_good_service AS name, short_name_good_service AS short_name,
  (SELECT count(DISTINCT source) FROM ({groups}) t WHERE t.code_good_service = g.code_good_service AND t.name_good_service = g.name_good_service) AS n_sources
FROM group_labels g UNION ALL
SELECT 'foods', row_number() OVER (ORDER BY line_no, code_food), code_food, name_food, short_name_food,
  (SELECT count(DISTINCT source) FROM ({foods}) t WHERE t.code_food = f.code_food AND t.name_food = f.name_food)
FROM food_labels f"""


def test_coverage_equals_sql(spark, data_root):
    from pricegrid.plans.oracles import LONG_FOODS_SQL, LONG_GROUPS_SQL

    for folder in ("sf0.01", "odd"):
        data_dir, root = str(data_root / folder), new_work_path(spark, "labels")
        write_lookup_csv(tables.group_labels(spark, data_dir), f"{root}/g.csv", ["code_good_service", "name_good_service", "short_name_good_service"], True)
        write_lookup_csv(tables.food_labels(spark, data_dir), f"{root}/f.csv", ["code_food", "name_food", "short_name_food"])
        found = releases.label_csv_coverage(spark, data_dir, f"{root}/g.csv", f"{root}/f.csv")
        assert sorted(map(tuple, found.collect())) == sorted(duckdb_rows(data_dir, SQL.format(groups=LONG_GROUPS_SQL, foods=LONG_FOODS_SQL), found.columns))
