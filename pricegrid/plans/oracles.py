"""DuckDB SQL that states what the jobs return, used by the tests as an independent check.

Each statement reads the tables of a data folder registered as views under their table names
(``sheet_rows``, ``workbook_files``, ``index_obs``, ``group_labels``, ``food_labels``).  The
month-map scan is written as a recursive left-to-right walk over the columns, a different
formulation from the window expression the Spark job uses.
"""

from __future__ import annotations

_MONTH_WORDS = (
    "january|february|march|april|may|june|july|august|september|october|november|december|"
    "jan|feb|mar|apr|jun|jul|aug|sep|sept|oct|nov|dec"
)
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _num(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, '{_NUMBER}') THEN CAST(trim({cell}) AS DOUBLE) END"


# Sheet layouts, positions of every data sheet, series rows, header columns and month tokens.
_GRID_CTES = rf"""
layout AS (
  SELECT * FROM (VALUES ('cpi - by Major Groups ', 5, 5, 6), ('cpi - data by major division ', 2, 3, 4))
    t(sheet, header_row, date_row, data_row)
),
pos AS (
  SELECT DISTINCT r.source, r.sheet, r.row_idx, r.cells FROM sheet_rows r JOIN layout l ON r.sheet = l.sheet
),
coded AS (
  SELECT p.source, p.sheet, p.row_idx, regexp_replace(p.cells[1], '\.0$', '') AS code, p.cells[3] AS name, p.cells
  FROM pos p JOIN layout l ON p.sheet = l.sheet
  WHERE p.row_idx >= l.data_row AND p.cells[1] IS NOT NULL
),
heads AS (
  SELECT h.source, l.sheet, h.cells AS hc, d.cells AS dc
  FROM layout l JOIN pos h ON h.sheet = l.sheet AND h.row_idx = l.header_row
  LEFT JOIN pos d ON d.sheet = l.sheet AND d.source = h.source AND d.row_idx = l.date_row
),
hcol_idx AS (
  SELECT source, sheet, hc, dc, unnest(range(3, greatest(len(hc), coalesce(len(dc), 0)))) AS col FROM heads
),
hcols AS (
  SELECT source, sheet, CAST(col AS INTEGER) AS col, hc[col + 1] AS header, dc[col + 1] AS date_cell,
    coalesce(lower(regexp_replace(hc[col + 1], '^\s+|\s+$', '', 'g')) = 'index', false) OR dc[col + 1] IS NOT NULL
      AS index_like,
    coalesce(contains(hc[col + 1], '%'), false) AS is_pct,
    coalesce(dc[col + 1], hc[col + 1]) AS token
  FROM hcol_idx
),
tok_clean AS (
  SELECT DISTINCT token,
    regexp_replace(regexp_replace(replace(token, '  ', ' '), '\.', '', 'g'), '^\s+|\s+$', '', 'g') AS t
  FROM hcols WHERE token IS NOT NULL
),
tok_parts AS (
  SELECT token, t,
    regexp_extract(t, '^(\d{{4}})-(\d{{1,2}})(-(\d{{1,2}}))?([ T]\d{{1,2}}:\d{{2}}(:\d{{2}}\d*)?)?$', ['y', 'm', 'x', 'd'])
      AS iso,
    regexp_full_match(t, '(\d{{4}})-(\d{{1,2}})(-(\d{{1,2}}))?([ T]\d{{1,2}}:\d{{2}}(:\d{{2}}\d*)?)?') AS is_iso,
    list_filter(regexp_extract_all(lower(t), '\p{{L}}+'), lambda w: regexp_full_match(w, '{_MONTH_WORDS}')) AS mwords,
    regexp_extract_all(t, '[0-9]+') AS digits,
    regexp_extract(t, '^(\d{{1,2}})/((\d{{1,2}})/)?(\d{{4}})$', ['m', 'x', 'd', 'y']) AS sl,
    regexp_full_match(t, '(\d{{1,2}})/((\d{{1,2}})/)?(\d{{4}})') AS is_slash
  FROM tok_clean
),
month_tokens AS (
  SELECT token, last_day(coalesce(
    CASE WHEN is_iso THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(iso.y AS INT), TRY_CAST(iso.m AS INT),
      TRY_CAST(coalesce(nullif(iso.d, ''), '1') AS INT)) AS DATE) END,
    CASE WHEN len(mwords) = 1 AND len(digits) = 1 AND length(digits[1]) = 4 THEN TRY_CAST(printf('%s-%02d-01', digits[1],
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(mwords[1], 1, 3)))
      AS DATE) END,
    CASE WHEN is_slash THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(sl.y AS INT), TRY_CAST(sl.m AS INT),
      TRY_CAST(coalesce(nullif(sl.d, ''), '1') AS INT)) AS DATE) END
  )) AS month_end
  FROM tok_parts
),
cand AS (
  SELECT h.*, m.month_end, h.index_like AND m.month_end IS NOT NULL AS candidate
  FROM hcols h LEFT JOIN month_tokens m ON h.token = m.token
),
scan AS (
  SELECT source, sheet, col, candidate AS accepted FROM cand WHERE col = 3
  UNION ALL
  SELECT c.source, c.sheet, c.col, c.candidate AND NOT (s.accepted AND c.is_pct)
  FROM scan s JOIN cand c ON c.source = s.source AND c.sheet = s.sheet AND c.col = s.col + 1
),
classified AS (
  SELECT c.*, s.accepted,
    coalesce(p.accepted, false) AND c.is_pct AS consumed,
    CASE WHEN s.accepted AND coalesce(n.is_pct, false) THEN c.col + 1 END AS pct_col
  FROM cand c JOIN scan s USING (source, sheet, col)
  LEFT JOIN scan p ON p.source = c.source AND p.sheet = c.sheet AND p.col = c.col - 1
  LEFT JOIN cand n ON n.source = c.source AND n.sheet = c.sheet AND n.col = c.col + 1
),
month_map AS (
  SELECT source, sheet, col AS index_col, CAST(date_trunc('month', month_end) AS DATE) AS date_month,
    CAST(pct_col AS INTEGER) AS pct_col
  FROM classified WHERE accepted
),
long_panel AS (
  SELECT c.source, c.sheet, c.row_idx, m.index_col, c.code, c.name, m.date_month,
    {_num("c.cells[m.index_col + 1]")} AS cpi_index,
    CASE WHEN m.pct_col IS NOT NULL THEN {_num("c.cells[m.pct_col + 1]")} END AS pct_change
  FROM coded c JOIN month_map m ON c.source = m.source AND c.sheet = m.sheet
)"""

_LONG_CTES = _GRID_CTES + r""",
long_divisions AS (
  SELECT source, row_idx, index_col, code AS code_good_service, name AS name_good_service, date_month, cpi_index, pct_change
  FROM long_panel WHERE sheet = 'cpi - data by major division '
),
long_groups AS (
  SELECT p.source, p.row_idx, p.index_col, p.code AS code_good_service, p.name AS name_good_service,
    g.short_name_good_service, g.line_no AS label_order, p.date_month, p.cpi_index, p.pct_change
  FROM long_panel p LEFT JOIN group_labels g ON p.code = g.code_good_service AND p.name = g.name_good_service
  WHERE p.sheet = 'cpi - by Major Groups '
),
long_foods AS (
  SELECT p.source, p.sheet, p.row_idx, p.index_col, p.name AS name_food, f.short_name_food, p.code AS code_food,
    p.date_month, p.cpi_index, p.pct_change
  FROM long_panel p LEFT JOIN food_labels f ON p.code = f.code_food AND p.name = f.name_food
  WHERE (p.sheet = 'cpi - by Major Groups ' AND p.code = '01')
     OR (p.sheet = 'cpi - data by major division ' AND starts_with(p.code, '01') AND length(p.code) = 4)
)"""


def _report_ctes(report: str, long: str, key: str, label: str, code: str, first: str, last: str, exclude: tuple[str, ...]) -> str:
    excl = ", ".join(f"'{c}'" for c in exclude)
    return f""",
{report}_key AS (
  SELECT {key}, max(date_month) AS latest,
    coalesce(max({label} = '{first}'), false) AS has_first, coalesce(max({label} = '{last}'), false) AS has_last
  FROM {long} GROUP BY {key}
),
{report}_cand AS (
  SELECT l.* FROM {long} l JOIN {report}_key k ON l.{key} = k.{key} AND l.date_month = k.latest
  WHERE l.{code} NOT IN ({excl})
),
{report}_rejects AS (
  SELECT DISTINCT '{ {"grp": "groups", "food": "foods"}[report] }' AS report, {key}, reason FROM (
    SELECT {key}, 'duplicate_label' AS reason FROM {long} WHERE {label} IS NOT NULL
      GROUP BY {key}, {label}, date_month HAVING count(*) > 1
    UNION ALL SELECT {key}, 'missing_pin' FROM {report}_key WHERE NOT has_first OR NOT has_last
    UNION ALL SELECT {key}, 'unlabelled_ranked' FROM {report}_cand WHERE {label} IS NULL
  )
),
{report}_rank AS (
  SELECT * FROM (
    SELECT {key}, 1 AS position, '{first}' AS label FROM {report}_key
    UNION ALL
    SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY cpi_index DESC NULLS LAST, {code}) + 1 AS INTEGER),
      {label} FROM {report}_cand
    UNION ALL
    SELECT k.{key}, CAST(2 + (SELECT count(*) FROM {report}_cand c WHERE c.{key} = k.{key}) AS INTEGER), '{last}'
    FROM {report}_key k
  ) WHERE {key} NOT IN (SELECT {key} FROM {report}_rejects)
)"""


_GROUP_REPORT = _report_ctes(
    "grp", "long_groups", "source", "short_name_good_service", "code_good_service", "All items", "Miscellaneous",
    ("0999", "02", "12", "13", "12+13"),
)
_FOOD_REPORT = _report_ctes(
    "food", "long_foods", "source", "short_name_food", "code_food", "All food and drink", "Other food products",
    ("01", "0119"),
)

_GROUP_COLUMNS = [
    ("All items", "all_items"), ("Food", "food"), ("Apparel", "apparel"), ("Housing", "housing"),
    ("Household goods", "household_goods"), ("Health", "health"), ("Transport", "transport"),
    ("Communication", "communication"), ("Leisure", "leisure"), ("Education", "education"),
    ("Eating out", "eating_out"), ("Miscellaneous", "miscellaneous"),
]
_FOOD_COLUMNS = [
    ("All food and drink", "all_food_and_drink"), ("Grains", "grains"), ("Meat", "meat"),
    ("Dairy and eggs", "dairy_and_eggs"), ("Fish", "fish"), ("Fats", "fats"), ("Fruit", "fruit"),
    ("Vegetables", "vegetables"), ("Water", "water"), ("Sweets", "sweets"), ("Hot drinks", "hot_drinks"),
    ("Other food products", "other_food_products"),
]


def _wide_select(report: str, long: str, key: str, label: str, columns: list[tuple[str, str]]) -> str:
    cols = ",\n    ".join(
        f"max(l.cpi_index) FILTER (WHERE r.label = '{lab}') AS {name}" for lab, name in columns
    )
    return f"""
SELECT l.{key}, l.date_month, strftime(l.date_month, '%B %Y') AS date_label,
    {cols}
FROM {long} l LEFT JOIN {report}_rank r ON l.{key} = r.{key} AND l.{label} = r.label
WHERE l.{key} NOT IN (SELECT {key} FROM {report}_rejects)
GROUP BY l.{key}, l.date_month"""


CODED_ROWS_SQL = f"WITH {_GRID_CTES} SELECT source, sheet, row_idx, code, name FROM coded"
HEADER_COLUMNS_SQL = f"WITH {_GRID_CTES} SELECT * FROM hcols"
MONTH_TOKENS_SQL = f"WITH RECURSIVE {_GRID_CTES} SELECT * FROM month_tokens"
MONTH_MAP_SQL = f"WITH RECURSIVE {_GRID_CTES} SELECT * FROM month_map"
REJECTED_MONTH_COLUMNS_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT source, sheet, col, token FROM classified
WHERE index_like AND NOT accepted AND NOT consumed AND month_end IS NULL"""
SHEETS_WITHOUT_MONTHS_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT source, sheet, count(DISTINCT row_idx) AS n_rows FROM pos
WHERE (source, sheet) NOT IN (SELECT (source, sheet) FROM month_map)
GROUP BY source, sheet"""
MISSING_MONTHS_SQL = f"""WITH RECURSIVE {_GRID_CTES},
spans AS (SELECT source, sheet, min(date_month) AS lo, max(date_month) AS hi FROM month_map GROUP BY source, sheet),
every AS (SELECT source, sheet, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date_month FROM spans)
SELECT e.* FROM every e ANTI JOIN month_map m USING (source, sheet, date_month)"""
LONG_PANEL_SQL = f"WITH RECURSIVE {_GRID_CTES} SELECT * FROM long_panel"
INVALID_VALUE_CELLS_SQL = f"""WITH RECURSIVE {_GRID_CTES},
cells AS (
  SELECT c.source, c.sheet, c.row_idx, m.index_col AS col, c.cells[m.index_col + 1] AS raw
  FROM coded c JOIN month_map m ON c.source = m.source AND c.sheet = m.sheet
  UNION ALL
  SELECT c.source, c.sheet, c.row_idx, m.pct_col, c.cells[m.pct_col + 1]
  FROM coded c JOIN month_map m ON c.source = m.source AND c.sheet = m.sheet WHERE m.pct_col IS NOT NULL
)
SELECT * FROM cells WHERE raw IS NOT NULL AND NOT regexp_full_match(raw, '{_NUMBER}')"""
GRID_REPEATS_SQL = """
SELECT source, sheet, row_idx, count(*) AS copies, count(DISTINCT cells) > 1 AS conflicting
FROM sheet_rows GROUP BY source, sheet, row_idx HAVING count(*) > 1"""
LONG_DIVISIONS_SQL = f"WITH RECURSIVE {_LONG_CTES} SELECT * FROM long_divisions"
LONG_GROUPS_SQL = f"WITH RECURSIVE {_LONG_CTES} SELECT * FROM long_groups"
LONG_FOODS_SQL = f"WITH RECURSIVE {_LONG_CTES} SELECT * FROM long_foods"
LATEST_PER_GROUP_SQL = f"""WITH RECURSIVE {_LONG_CTES}
SELECT source, row_idx, index_col, code_good_service, name_good_service, short_name_good_service, label_order,
  date_month, cpi_index, pct_change
FROM long_groups
QUALIFY row_number() OVER (PARTITION BY source, code_good_service ORDER BY date_month DESC, index_col DESC, row_idx DESC) = 1"""
LATEST_PER_DIVISION_NAME_SQL = f"""WITH RECURSIVE {_LONG_CTES}
SELECT * FROM long_divisions WHERE name_good_service IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, name_good_service
  ORDER BY code_good_service COLLATE "C" DESC, date_month DESC, index_col DESC, row_idx DESC) = 1"""
LAST_TEN_DIVISIONS_SQL = f"""WITH RECURSIVE {_LONG_CTES},
latest AS (
  SELECT * FROM long_divisions WHERE name_good_service IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, name_good_service
    ORDER BY code_good_service COLLATE "C" DESC, date_month DESC, index_col DESC, row_idx DESC) = 1
)
SELECT * FROM latest
QUALIFY row_number() OVER (PARTITION BY source
  ORDER BY code_good_service COLLATE "C" DESC, date_month DESC, index_col DESC, row_idx DESC) <= 10"""
LATEST_PER_FOOD_SQL = f"""WITH RECURSIVE {_LONG_CTES}
SELECT * FROM long_foods
QUALIFY row_number() OVER (PARTITION BY source, code_food ORDER BY date_month DESC, index_col DESC, row_idx DESC) = 1"""
LATEST_MONTH_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT source, sheet, max(date_month) AS latest_month, count(DISTINCT date_month) AS n_months
FROM long_panel GROUP BY source, sheet"""
SERIES_CATALOG_SQL = f"""WITH RECURSIVE {_GRID_CTES}
SELECT source, sheet, code, name, count(*) AS n_rows, count(cpi_index) AS n_values,
  min(date_month) FILTER (WHERE cpi_index IS NOT NULL) AS first_month,
  max(date_month) FILTER (WHERE cpi_index IS NOT NULL) AS last_month
FROM long_panel GROUP BY source, sheet, code, name"""
UNLABELLED_SERIES_SQL = f"""WITH RECURSIVE {_LONG_CTES}
SELECT 'groups' AS report, source, code_good_service AS code, name_good_service AS name, count(*) AS n_rows
FROM long_groups WHERE short_name_good_service IS NULL GROUP BY ALL
UNION ALL
SELECT 'foods', source, code_food, name_food, count(*) FROM long_foods WHERE short_name_food IS NULL GROUP BY ALL"""
_DIVISION_CODES = f"""WITH {_GRID_CTES},
codes AS (SELECT DISTINCT source, code FROM coded WHERE sheet = 'cpi - data by major division '),
levels AS (
  SELECT source, code,
    CASE WHEN regexp_full_match(code, '[0-9]+') AND code <> '0999' THEN length(code) END AS level
  FROM codes
),
parents AS (SELECT source, code, level, CASE WHEN level > 2 THEN substr(code, 1, length(code) - 1) END AS parent FROM levels)"""
CODE_LEVELS_SQL = _DIVISION_CODES + """
SELECT code, CAST(any_value(level) AS INTEGER) AS level, any_value(parent) AS parent, count(DISTINCT source) AS n_sources
FROM parents GROUP BY code"""
HIERARCHY_ORPHANS_SQL = _DIVISION_CODES + """
SELECT p.source, p.code, p.parent FROM parents p
WHERE p.parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.source = p.source AND c.code = p.parent)"""
PCT_CHANGE_CHECK_SQL = f"""WITH RECURSIVE {_GRID_CTES},
prev AS (
  SELECT source, sheet, row_idx, date_month, arg_max(cpi_index, index_col) AS prev_index
  FROM long_panel WHERE cpi_index IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT l.source, l.sheet, l.row_idx, l.index_col, l.date_month, p.prev_index, l.cpi_index, l.pct_change,
    100 * (l.cpi_index / p.prev_index - 1) AS implied
  FROM long_panel l JOIN prev p ON l.source = p.source AND l.sheet = p.sheet AND l.row_idx = p.row_idx
    AND p.date_month = CAST(l.date_month - INTERVAL 1 MONTH AS DATE)
  WHERE l.cpi_index IS NOT NULL AND l.pct_change IS NOT NULL
)
SELECT * FROM j WHERE abs(implied - pct_change) > 0.1"""
WIDE_REJECTS_SQL = f"""WITH RECURSIVE {_LONG_CTES}{_GROUP_REPORT}{_FOOD_REPORT}
SELECT * FROM grp_rejects UNION ALL SELECT * FROM food_rejects"""
PIVOT_DUPLICATES_SQL = f"""WITH RECURSIVE {_LONG_CTES}
SELECT 'groups' AS report, source, short_name_good_service AS label, date_month, count(*) AS n_rows
FROM long_groups WHERE short_name_good_service IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'foods', source, short_name_food, date_month, count(*)
FROM long_foods WHERE short_name_food IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
RANK_GROUPS_SQL = f"""WITH RECURSIVE {_LONG_CTES}{_GROUP_REPORT}
SELECT r.source, r.position, r.label, coalesce(g.code_good_service, c.code_good_service) AS code
FROM grp_rank r LEFT JOIN group_labels g ON g.short_name_good_service = r.label
LEFT JOIN (SELECT DISTINCT source, short_name_good_service, code_good_service FROM grp_cand) c
  ON c.source = r.source AND c.short_name_good_service = r.label"""
RANK_FOODS_SQL = f"""WITH RECURSIVE {_LONG_CTES}{_FOOD_REPORT}
SELECT r.source, r.position, r.label, coalesce(f.code_food, c.code_food) AS code
FROM food_rank r LEFT JOIN food_labels f ON f.short_name_food = r.label
LEFT JOIN (SELECT DISTINCT source, short_name_food, code_food FROM food_cand) c
  ON c.source = r.source AND c.short_name_food = r.label"""
WIDE_GROUPS_SQL = f"WITH RECURSIVE {_LONG_CTES}{_GROUP_REPORT}" + _wide_select(
    "grp", "long_groups", "source", "short_name_good_service", _GROUP_COLUMNS
)
WIDE_FOODS_SQL = f"WITH RECURSIVE {_LONG_CTES}{_FOOD_REPORT}" + _wide_select(
    "food", "long_foods", "source", "short_name_food", _FOOD_COLUMNS
)
LAST_TWELVE_MONTHS_GROUPS_SQL = f"""SELECT * FROM ({WIDE_GROUPS_SQL})
QUALIFY row_number() OVER (PARTITION BY source ORDER BY date_month DESC) <= 12"""
LAST_TWELVE_MONTHS_FOODS_SQL = f"""SELECT * FROM ({WIDE_FOODS_SQL})
QUALIFY row_number() OVER (PARTITION BY source ORDER BY date_month DESC) <= 12"""
LOOKUP_CHECK_SQL = """
SELECT 'groups' AS lookup, code_good_service AS value, 'duplicate_code' AS problem FROM group_labels GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'groups', short_name_good_service, 'duplicate_label' FROM group_labels
  WHERE short_name_good_service IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'groups', NULL, 'null_label' FROM group_labels WHERE short_name_good_service IS NULL
UNION ALL SELECT 'groups', CAST(line_no AS VARCHAR), 'duplicate_line' FROM group_labels GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'foods', code_food, 'duplicate_code' FROM food_labels GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'foods', short_name_food, 'duplicate_label' FROM food_labels
  WHERE short_name_food IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'foods', NULL, 'null_label' FROM food_labels WHERE short_name_food IS NULL
UNION ALL SELECT 'foods', CAST(line_no AS VARCHAR), 'duplicate_line' FROM food_labels GROUP BY 2 HAVING count(*) > 1"""

RELEASE_HEALTH_SQL = f"""WITH RECURSIVE {_LONG_CTES}{_GROUP_REPORT}{_FOOD_REPORT},
srcs AS (SELECT DISTINCT source FROM sheet_rows),
sheets AS (
  SELECT source, bool_or(sheet = 'cpi - by Major Groups ') AS has_groups,
    bool_or(sheet = 'cpi - data by major division ') AS has_divisions
  FROM pos GROUP BY source
),
latest AS (
  SELECT source, max(date_month) FILTER (WHERE sheet = 'cpi - by Major Groups ') AS groups_latest,
    max(date_month) FILTER (WHERE sheet = 'cpi - data by major division ') AS divisions_latest
  FROM long_panel GROUP BY source
),
series AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT source, sheet, code, name FROM long_panel) GROUP BY source),
invalid AS (
  SELECT source, count(*) AS n FROM (
    SELECT c.source, c.cells[m.index_col + 1] AS raw
    FROM coded c JOIN month_map m ON c.source = m.source AND c.sheet = m.sheet
    UNION ALL
    SELECT c.source, c.cells[m.pct_col + 1]
    FROM coded c JOIN month_map m ON c.source = m.source AND c.sheet = m.sheet WHERE m.pct_col IS NOT NULL
  ) WHERE raw IS NOT NULL AND NOT regexp_full_match(raw, '{_NUMBER}') GROUP BY source
),
rejected AS (
  SELECT source, count(*) AS n FROM classified
  WHERE index_like AND NOT accepted AND NOT consumed AND month_end IS NULL GROUP BY source
),
unlabelled AS (
  SELECT source, count(*) AS n FROM (
    SELECT DISTINCT source, code_good_service, name_good_service FROM long_groups WHERE short_name_good_service IS NULL
    UNION ALL
    SELECT DISTINCT source, code_food, name_food FROM long_foods WHERE short_name_food IS NULL
  ) GROUP BY source
),
rejects AS (
  SELECT source, count(*) AS n FROM (SELECT * FROM grp_rejects UNION ALL SELECT * FROM food_rejects) GROUP BY source
)
SELECT s.source, coalesce(h.has_groups, false) AS has_groups, coalesce(h.has_divisions, false) AS has_divisions,
  l.groups_latest, l.divisions_latest, coalesce(se.n, 0) AS n_series, coalesce(i.n, 0) AS n_invalid_cells,
  coalesce(r.n, 0) AS n_rejected_columns, coalesce(u.n, 0) AS n_unlabelled, coalesce(w.n, 0) AS rejected_wide
FROM srcs s LEFT JOIN sheets h USING (source) LEFT JOIN latest l USING (source) LEFT JOIN series se USING (source)
LEFT JOIN invalid i USING (source) LEFT JOIN rejected r USING (source) LEFT JOIN unlabelled u USING (source)
LEFT JOIN rejects w USING (source)"""

SHEET_AGREEMENT_SQL = f"""WITH RECURSIVE {_GRID_CTES},
last AS (
  SELECT * FROM long_panel WHERE cpi_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, sheet, code, date_month ORDER BY index_col DESC, row_idx DESC) = 1
)
SELECT g.source, g.code, g.date_month, g.cpi_index AS groups_index, d.cpi_index AS divisions_index,
  g.cpi_index - d.cpi_index AS gap
FROM last g JOIN last d ON g.source = d.source AND g.code = d.code AND g.date_month = d.date_month
WHERE g.sheet = 'cpi - by Major Groups ' AND d.sheet = 'cpi - data by major division '
  AND abs(g.cpi_index - d.cpi_index) > 0.01"""

# Office feeds.
_CLEAN_OBS = r"""clean AS (
  SELECT * REPLACE (regexp_replace(code, '\.0$', '') AS code) FROM index_obs WHERE code IS NOT NULL
),
cur AS (
  SELECT office, panel, code, name, date_month, release_month, received_at, cpi_index, pct_change FROM clean
  QUALIFY row_number() OVER (PARTITION BY office, panel, code, name, date_month
    ORDER BY release_month DESC, received_at DESC, cpi_index DESC NULLS LAST, pct_change DESC NULLS LAST) = 1
)"""
OBS_CURRENT_VINTAGE_SQL = f"WITH {_CLEAN_OBS} SELECT * FROM cur"
OBS_REVISIONS_SQL = f"""WITH {_CLEAN_OBS},
per_release AS (
  SELECT office, panel, code, name, date_month, release_month, cpi_index FROM clean
  QUALIFY row_number() OVER (PARTITION BY office, panel, code, name, date_month, release_month
    ORDER BY received_at DESC, cpi_index DESC NULLS LAST) = 1
),
agg AS (
  SELECT office, panel, code, name, date_month, count(*) AS n_releases,
    min(release_month) AS first_release, arg_min_null(cpi_index, release_month) AS first_value,
    max(release_month) AS last_release
  FROM per_release GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.office, a.panel, a.code, a.name, a.date_month, a.n_releases, a.first_release, a.first_value,
  a.last_release, c.cpi_index AS last_value, c.cpi_index - a.first_value AS change
FROM agg a JOIN cur c USING (office, panel, code, name, date_month)"""
OBS_RESEND_CONFLICTS_SQL = f"""WITH {_CLEAN_OBS}
SELECT office, panel, release_month, code, name, date_month,
  count(DISTINCT (cpi_index, pct_change)) AS n_versions,
  arg_max_null(cpi_index, (received_at, coalesce(cpi_index, -1e308))) AS kept_value
FROM clean GROUP BY ALL HAVING count(DISTINCT (cpi_index, pct_change)) > 1"""
OBS_LATE_RELEASES_SQL = """
WITH rel AS (SELECT office, release_month, min(received_at) AS first_received FROM index_obs GROUP BY ALL)
SELECT a.office, a.release_month, a.first_received, count(*) AS n_overtaking
FROM rel a JOIN rel b ON a.office = b.office AND b.release_month > a.release_month AND b.first_received < a.first_received
GROUP BY ALL"""
OBS_REPEATED_ROWS_SQL = """
SELECT office, panel, release_month, code, name, date_month, cpi_index, pct_change, received_at, count(*) AS copies
FROM index_obs GROUP BY ALL HAVING count(*) > 1"""
OBS_RELEASE_COVERAGE_SQL = r"""
SELECT office, release_month, count(*) AS n_rows,
  count(DISTINCT (panel, regexp_replace(code, '\.0$', ''), name)) FILTER (WHERE code IS NOT NULL) AS n_series,
  min(date_month) AS first_month, max(date_month) AS last_month,
  count(*) FILTER (WHERE cpi_index IS NULL) AS n_null_index,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM index_obs GROUP BY ALL"""
_OBS_GROUPS_BODY = """
SELECT c.office, c.code AS code_good_service, c.name AS name_good_service, g.short_name_good_service,
  g.line_no AS label_order, c.date_month, c.cpi_index, c.pct_change
FROM cur c LEFT JOIN group_labels g ON c.code = g.code_good_service AND c.name = g.name_good_service
WHERE c.panel = 'groups'"""
_OBS_FOODS_BODY = """
SELECT c.office, c.panel, c.name AS name_food, f.short_name_food, c.code AS code_food, c.date_month, c.cpi_index, c.pct_change
FROM cur c LEFT JOIN food_labels f ON c.code = f.code_food AND c.name = f.name_food
WHERE (c.panel = 'groups' AND c.code = '01') OR (c.panel = 'divisions' AND starts_with(c.code, '01') AND length(c.code) = 4)"""
OBS_LONG_GROUPS_SQL = f"WITH {_CLEAN_OBS}{_OBS_GROUPS_BODY}"
OBS_LONG_FOODS_SQL = f"WITH {_CLEAN_OBS}{_OBS_FOODS_BODY}"
OBS_PCT_CHECK_SQL = f"""WITH {_CLEAN_OBS},
j AS (
  SELECT c.office, c.panel, c.code, c.name, c.date_month, p.cpi_index AS prev_index, c.cpi_index, c.pct_change,
    100 * (c.cpi_index / p.cpi_index - 1) AS implied
  FROM cur c JOIN cur p ON c.office = p.office AND c.panel = p.panel AND c.code = p.code AND c.name = p.name
    AND p.date_month = CAST(c.date_month - INTERVAL 1 MONTH AS DATE)
  WHERE c.cpi_index IS NOT NULL AND c.pct_change IS NOT NULL AND p.cpi_index IS NOT NULL
)
SELECT * FROM j WHERE abs(implied - pct_change) > 0.1"""
OBS_SERIES_ESTIMATE_SQL = f"""WITH {_CLEAN_OBS}
SELECT date_month, CAST(count(DISTINCT (office, panel, code, name)) AS DOUBLE) AS approx_series FROM cur GROUP BY ALL"""
_OBS_LONG_CTES = f"""{_CLEAN_OBS},
obs_groups AS ({_OBS_GROUPS_BODY}),
obs_foods AS ({_OBS_FOODS_BODY})"""
_OBS_GROUP_REPORT = _report_ctes(
    "grp", "obs_groups", "office", "short_name_good_service", "code_good_service", "All items", "Miscellaneous",
    ("0999", "02", "12", "13", "12+13"),
)
_OBS_FOOD_REPORT = _report_ctes(
    "food", "obs_foods", "office", "short_name_food", "code_food", "All food and drink", "Other food products",
    ("01", "0119"),
)
OBS_WIDE_GROUPS_SQL = f"WITH {_OBS_LONG_CTES}{_OBS_GROUP_REPORT}" + _wide_select(
    "grp", "obs_groups", "office", "short_name_good_service", _GROUP_COLUMNS
)
OBS_WIDE_FOODS_SQL = f"WITH {_OBS_LONG_CTES}{_OBS_FOOD_REPORT}" + _wide_select(
    "food", "obs_foods", "office", "short_name_food", _FOOD_COLUMNS
)
OBS_AS_KNOWN_SQL = f"""WITH {_CLEAN_OBS},
times AS (SELECT DISTINCT office, panel, code, name, date_month, received_at AS seen FROM clean),
known AS (
  SELECT t.*, c.release_month, c.cpi_index, c.pct_change
  FROM times t JOIN clean c USING (office, panel, code, name, date_month) WHERE c.received_at <= t.seen
  QUALIFY row_number() OVER (PARTITION BY t.office, t.panel, t.code, t.name, t.date_month, t.seen
    ORDER BY c.release_month DESC, c.received_at DESC, c.cpi_index DESC NULLS LAST, c.pct_change DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM known WINDOW w AS (PARTITION BY office, panel, code, name, date_month ORDER BY seen)
  QUALIFY row_number() OVER w = 1 OR lag(cpi_index) OVER w IS DISTINCT FROM cpi_index OR lag(pct_change) OVER w IS DISTINCT FROM pct_change
)
SELECT office, panel, code, name, date_month, seen AS valid_from,
  lead(seen) OVER (PARTITION BY office, panel, code, name, date_month ORDER BY seen) AS valid_to, release_month, cpi_index, pct_change
FROM changed"""
PARENT_INDEX_CHECK_SQL = f"""WITH panel AS ({LONG_PANEL_SQL}),
links AS (
  SELECT *, left(code, -1) AS parent FROM panel
  WHERE sheet LIKE '%division %' AND regexp_full_match(code, '[0-9]{{3,}}') AND code <> '0999'
  UNION ALL SELECT *, '0999' FROM panel WHERE sheet LIKE '%Groups %' AND regexp_full_match(code, '0[1-9]|1[0-3]')
  UNION ALL SELECT *, '12+13' FROM panel WHERE sheet LIKE '%Groups %' AND code IN ('12', '13')
),
kids AS (
  SELECT source, sheet, date_month, parent AS code, min(cpi_index) AS min_child, max(cpi_index) AS max_child,
    count(cpi_index) AS n_children, count(*) - count(cpi_index) AS n_missing
  FROM links GROUP BY ALL
)
SELECT p.source, p.sheet, p.row_idx, p.index_col, p.code, p.date_month, p.cpi_index, min_child, max_child, n_children, n_missing
FROM panel p JOIN kids USING (source, sheet, date_month, code)
WHERE p.cpi_index < min_child - 0.105 OR p.cpi_index > max_child + 0.105"""
WORKBOOK_DUPLICATES_SQL = """
WITH h AS (SELECT path, sha256(content) AS digest FROM workbook_files),
g AS (SELECT digest, min(path) AS group_path, count(*) AS copies FROM h GROUP BY digest HAVING count(*) > 1)
SELECT h.path, g.group_path, g.copies FROM h JOIN g USING (digest)"""
#: The changes whose spread ``first_change_quantiles`` estimates.
FIRST_CHANGES_SQL = """
SELECT panel, regexp_replace(code, '\\.0$', '') AS code, arg_max(pct_change, (received_at, coalesce(cpi_index, -1e300), coalesce(pct_change, -1e300))) AS change
FROM index_obs WHERE code IS NOT NULL AND date_month = release_month
GROUP BY office, panel, name, release_month, regexp_replace(code, '\\.0$', '') HAVING change IS NOT NULL"""

ORACLE_SQL: dict[str, str] = {
    "coded_rows": CODED_ROWS_SQL,
    "header_columns": HEADER_COLUMNS_SQL,
    "month_tokens": MONTH_TOKENS_SQL,
    "month_map": MONTH_MAP_SQL,
    "rejected_month_columns": REJECTED_MONTH_COLUMNS_SQL,
    "sheets_without_months": SHEETS_WITHOUT_MONTHS_SQL,
    "missing_months": MISSING_MONTHS_SQL,
    "long_panel": LONG_PANEL_SQL,
    "invalid_value_cells": INVALID_VALUE_CELLS_SQL,
    "grid_repeats": GRID_REPEATS_SQL,
    "long_divisions": LONG_DIVISIONS_SQL,
    "long_groups": LONG_GROUPS_SQL,
    "long_foods": LONG_FOODS_SQL,
    "latest_per_group": LATEST_PER_GROUP_SQL,
    "latest_per_division_name": LATEST_PER_DIVISION_NAME_SQL,
    "last_ten_divisions": LAST_TEN_DIVISIONS_SQL,
    "latest_per_food": LATEST_PER_FOOD_SQL,
    "latest_month": LATEST_MONTH_SQL,
    "series_catalog": SERIES_CATALOG_SQL,
    "unlabelled_series": UNLABELLED_SERIES_SQL,
    "code_levels": CODE_LEVELS_SQL,
    "hierarchy_orphans": HIERARCHY_ORPHANS_SQL,
    "pct_change_check": PCT_CHANGE_CHECK_SQL,
    "wide_rejects": WIDE_REJECTS_SQL,
    "pivot_duplicates": PIVOT_DUPLICATES_SQL,
    "rank_groups": RANK_GROUPS_SQL,
    "rank_foods": RANK_FOODS_SQL,
    "wide_groups": WIDE_GROUPS_SQL,
    "wide_foods": WIDE_FOODS_SQL,
    "last_twelve_months_groups": LAST_TWELVE_MONTHS_GROUPS_SQL,
    "last_twelve_months_foods": LAST_TWELVE_MONTHS_FOODS_SQL,
    "lookup_check": LOOKUP_CHECK_SQL,
    "release_health": RELEASE_HEALTH_SQL,
    "sheet_agreement": SHEET_AGREEMENT_SQL,
    "obs_current_vintage": OBS_CURRENT_VINTAGE_SQL,
    "obs_vintage_stream": OBS_CURRENT_VINTAGE_SQL,
    "obs_revisions": OBS_REVISIONS_SQL,
    "obs_resend_conflicts": OBS_RESEND_CONFLICTS_SQL,
    "obs_late_releases": OBS_LATE_RELEASES_SQL,
    "obs_repeated_rows": OBS_REPEATED_ROWS_SQL,
    "obs_release_coverage": OBS_RELEASE_COVERAGE_SQL,
    "obs_long_groups": OBS_LONG_GROUPS_SQL,
    "obs_long_foods": OBS_LONG_FOODS_SQL,
    "obs_pct_check": OBS_PCT_CHECK_SQL,
    "obs_series_estimate": OBS_SERIES_ESTIMATE_SQL,
    "obs_wide_groups": OBS_WIDE_GROUPS_SQL,
    "obs_wide_foods": OBS_WIDE_FOODS_SQL,
    "workbook_duplicates": WORKBOOK_DUPLICATES_SQL,
    "obs_as_known": OBS_AS_KNOWN_SQL,
    "parent_index_check": PARENT_INDEX_CHECK_SQL,
}
