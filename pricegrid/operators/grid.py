"""From positioned sheet rows to a long panel.

A data sheet is a grid: title rows, one header row (and in the divisions layout a separate row of
month dates), then one row per series with its code and name in fixed columns and one value column
per month, often followed by a percent-change column.  The operators here find those months in the
headers and unpivot the value cells, keeping every step a Spark expression.

Repeated positions (the same source, sheet and row index delivered twice) are identical copies, so
they are collapsed with one aggregation.  Rows are dealt by sheet and a part of its rows, which spreads evenly across tasks even
when one workbook holds a large share of all rows, and serves the join with the sheet's months too: wide rows travel once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.functions import is_number, month_end, month_start, normalize_code, to_number
from pricegrid.layouts import DATA_SHEETS, SheetLayout
from pricegrid.operators.skew import part_of, spread_join

POSITION = ["source", "sheet", "row_idx"]
SHEET = ["source", "sheet"]
# White space of any script, no-break spaces and separator controls included.
_SPACE_AROUND = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def plain_text(text: Column | str) -> Column:
    """The text in lower case without white space around it."""
    return F.lower(F.regexp_replace(text, _SPACE_AROUND, ""))


def _by_layout(layouts: Sequence[SheetLayout], attr: str) -> Column:
    """A column holding ``attr`` of the layout whose sheet name the row carries (null otherwise)."""
    expr = None
    for layout in layouts:
        value = F.lit(getattr(layout, attr))
        expr = F.when(F.col("sheet") == layout.sheet, value) if expr is None else expr.when(
            F.col("sheet") == layout.sheet, value
        )
    return expr


def _cell(layouts: Sequence[SheetLayout], attr: str) -> Column:
    return F.get(F.col("cells"), _by_layout(layouts, attr))


def pack_cells(rows: DataFrame) -> DataFrame:
    """Cells as one text, which takes less than half the room of an array when rows travel."""
    return rows.withColumn("cells", F.to_json("cells"))


def unpack_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cells", F.from_json("cells", "array<string>"))


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per position, with its ``_part`` for ``spread_join``.  Copies of a position are identical, so a distinct over
    the whole row (a hash aggregation, no sort) keeps exactly one."""
    if "_part" in rows.columns:
        return rows.distinct()
    return rows.withColumn("_part", part_of(["row_idx"])).repartition(*SHEET, "_part").distinct()


def data_sheet_rows(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Rows of the data sheets only, matched by exact sheet name."""
    return rows.filter(F.col("sheet").isin([layout.sheet for layout in layouts]))


def series_rows(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Rows of the data sheets at or after the first data row that have a code, copies included."""
    return data_sheet_rows(rows, layouts).filter(
        (F.col("row_idx") >= _by_layout(layouts, "data_row")) & _cell(layouts, "code_col").isNotNull()
    )


def coded_rows(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS, keep_cells: bool = False, numbers: bool = True) -> DataFrame:
    """Series rows of each data sheet: one per position at or after the first data row with a code.

    ``code`` is the code cell with one trailing ``.0`` removed, ``name`` the name cell as stored.
    Notes and blank rows without a code are dropped; a footnote in the code column stays.  Without ``numbers``, of the cells only
    texts among the values are kept: enough to find series and faulty cells, and a small part of what travels otherwise.
    """
    df = series_rows(rows, layouts)
    cols = [
        "source",
        "sheet",
        "row_idx",
        normalize_code(_cell(layouts, "code_col")).alias("code"),
        _cell(layouts, "name_col").alias("name"),
    ]
    if keep_cells:
        dealt = [c for c in df.columns if c == "_part"]
        first = _by_layout(layouts, "first_value_col")
        texts = F.transform("cells", lambda cell, col: F.when((col >= first) & ~is_number(cell), cell))
        cells = F.col("cells") if numbers else texts.alias("cells")
        return unpack_cells(collapse_copies(pack_cells(df.select(*cols, cells, *dealt))))
    return collapse_copies(df.select(*cols)).drop("_part")


def series_codes(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Sheet and code of every series row, copies included."""
    return series_rows(rows, layouts).select(*SHEET, normalize_code(_cell(layouts, "code_col")).alias("code"))


def header_columns(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Every value column of each data sheet, classified from its header and date cells.

    ``index_like``: the header, stripped and lower-cased, is ``index``, or the date cell is not
    blank.  ``is_pct``: the header contains ``%``.  ``token``: the date cell, else the header.
    A sheet without its header row gives no rows.
    """
    header_row = _by_layout(layouts, "header_row")
    date_row = _by_layout(layouts, "date_row")
    # Copies of a position are identical, so taking the max per sheet needs no de-duplication,
    # and the window and per-sheet nesting downstream reuse this grouping's partitioning.
    heads = (
        data_sheet_rows(rows, layouts)
        .filter((F.col("row_idx") == header_row) | (F.col("row_idx") == date_row))
        .groupBy(*SHEET)
        .agg(
            F.max(F.when(F.col("row_idx") == header_row, F.col("cells"))).alias("header_cells"),
            F.max(F.when(F.col("row_idx") == date_row, F.col("cells"))).alias("date_cells"),
        )
        .filter(F.col("header_cells").isNotNull())
    )
    first = _by_layout(layouts, "first_value_col")
    last = F.greatest(F.size("header_cells"), F.coalesce(F.size("date_cells"), F.lit(0))) - 1
    cols = heads.select(*SHEET, "header_cells", "date_cells", F.explode(F.when(last >= first, F.sequence(first, last))).alias("col"))
    header = F.get(F.col("header_cells"), F.col("col"))
    date_cell = F.get(F.col("date_cells"), F.col("col"))
    return cols.select(
        *SHEET,
        F.col("col").cast("int").alias("col"),
        header.alias("header"),
        date_cell.alias("date_cell"),
        (F.coalesce(plain_text(header) == "index", F.lit(False)) | date_cell.isNotNull()).alias("index_like"),
        F.coalesce(header.contains("%"), F.lit(False)).alias("is_pct"),
        F.coalesce(date_cell, header).alias("token"),
    )


def month_tokens(headers: DataFrame) -> DataFrame:
    """Each distinct non-null header token with the last day of the month it names, or null."""
    return headers.select("token").filter(F.col("token").isNotNull()).distinct().select(
        "token", month_end(F.col("token")).alias("month_end")
    )


def classify_columns(headers: DataFrame) -> DataFrame:
    """Header columns with the month-map decision for each.

    A column is a *candidate* when it is index-like and its token parses.  Scanning left to right,
    a candidate is *accepted* unless the column before it was accepted and it is a percent column,
    in which case it is *consumed* as that month's percent change.  The scan needs no loop: a new
    run starts wherever a column is not (a percent column right after a candidate), and within a
    run the candidates at even offsets are accepted.
    """
    w = Window.partitionBy(*SHEET).orderBy("col")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = headers.withColumn("month_end", month_end(F.col("token")))
    df = df.withColumn("candidate", F.col("index_like") & F.col("month_end").isNotNull())
    df = df.withColumn("link", F.lag("candidate", 1, False).over(w) & F.col("is_pct"))
    df = df.withColumn("run_start", F.max(F.when(~F.col("link"), F.col("col"))).over(running))
    df = df.withColumn("accepted", F.col("candidate") & (((F.col("col") - F.col("run_start")) % 2) == 0))
    df = df.withColumn("consumed", F.lag("accepted", 1, False).over(w) & F.col("is_pct"))
    df = df.withColumn(
        "pct_col", F.when(F.col("accepted") & F.lead("is_pct", 1, False).over(w), F.col("col") + 1)
    )
    return df.drop("link", "run_start")


def month_map(classified: DataFrame) -> DataFrame:
    """One row per accepted column: its month (first day) and its percent column, if any."""
    return classified.filter("accepted").select(
        *SHEET,
        F.col("col").alias("index_col"),
        month_start(F.col("month_end")).alias("date_month"),
        F.col("pct_col").cast("int").alias("pct_col"),
    )


def rejected_month_columns(classified: DataFrame) -> DataFrame:
    """Index-like columns skipped without notice: not accepted, not consumed, token does not parse."""
    return classified.filter(
        F.col("index_like") & ~F.col("accepted") & ~F.col("consumed") & F.col("month_end").isNull()
    ).select(*SHEET, "col", "token")


def sheets_without_months(rows: DataFrame, months: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Data sheets present in the rows that yield no month column, with their count of positions."""
    present = data_sheet_rows(rows, layouts).groupBy(*SHEET).agg(F.countDistinct("row_idx").alias("n_rows"))
    return present.join(months.select(*SHEET).distinct(), SHEET, "left_anti")


def missing_months(months: DataFrame) -> DataFrame:
    """Calendar months strictly between a sheet's first and last month that no column carries."""
    spans = months.groupBy(*SHEET).agg(
        F.min("date_month").alias("lo"), F.max("date_month").alias("hi"), F.collect_set("date_month").alias("have")
    )
    every = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))
    return spans.select(*SHEET, F.explode(F.array_except(every, F.col("have"))).alias("date_month"))


def unpivot_cells(coded: DataFrame, months: DataFrame) -> DataFrame:
    """One row per (series row, month column) of the same sheet, with the raw index and percent text.

    The month map is nested per sheet, so the side joined to the rows has one row per sheet; the
    runtime planner broadcasts it when it measures small, and a sheet's rows are spread over
    several tasks (``spread_join``).  The cells are picked inside a ``transform`` before ``inline``, so the wide cell array is never
    copied into the generated rows.  If ``months`` has ``prev_index``, columns of the month before, ``raw_prev`` lists their cells.
    """
    columns = [c for c in months.columns if c not in SHEET]
    per_sheet = months.groupBy(*SHEET).agg(F.collect_list(F.struct(*columns)).alias("months"))
    cells = F.col("cells")
    before = ["raw_prev"] if "prev_index" in columns else []
    picked = F.transform(
        F.col("months"),
        lambda m: F.struct(
            m["index_col"].alias("index_col"),
            m["pct_col"].alias("pct_col"),
            m["date_month"].alias("date_month"),
            F.get(cells, m["index_col"]).alias("raw_index"),
            F.when(m["pct_col"].isNotNull(), F.get(cells, m["pct_col"])).alias("raw_pct"),
            *(F.transform(m["prev_index"], lambda col: F.get(cells, col)).alias(c) for c in before),
        ),
    )
    df = spread_join(coded, per_sheet, SHEET, spread=["row_idx"]).select(*POSITION, "code", "name", F.inline(picked))
    return df.select(*POSITION, "index_col", "pct_col", "code", "name", "date_month", "raw_index", "raw_pct", *before)


def first_number(cells: Column) -> Column:
    """The first of some cells that holds a number."""
    return F.get(F.filter(F.transform(cells, to_number), lambda v: v.isNotNull()), F.lit(0))


def annual_averages(coded: DataFrame, headers: DataFrame, months: DataFrame) -> DataFrame:
    """Yearly mean index of every series row next to the average printed in its sheet (column ``Ave.2023``).

    The mean needs all twelve months.  Where a month or a year has several columns, the last one with a number
    counts.  Both are worked out inside the row, so no row per month is made.
    """
    token = plain_text("token")
    printed = headers.filter(token.rlike(r"^ave\.[0-9]{4}$")).select(*SHEET, F.right(token, F.lit(4)).cast("int").alias("year"), F.lit(0).alias("month"), "col")
    monthly = months.select(*SHEET, F.year("date_month").alias("year"), F.month("date_month").alias("month"), F.col("index_col").alias("col"))
    columns = monthly.unionByName(printed).groupBy(*SHEET, "year", "month").agg(F.sort_array(F.collect_list("col"), asc=False).alias("cols"))
    years = columns.groupBy(*SHEET, "year").agg(
        F.collect_list(F.when(F.col("month") > 0, F.col("cols"))).alias("months"),
        F.max(F.when(F.col("month") == 0, F.col("cols"))).alias("printed"),
    )
    per_sheet = years.groupBy(*SHEET).agg(F.collect_list(F.struct("year", "months", "printed")).alias("years"))
    cells = F.col("cells")

    def last_number(cols: Column) -> Column:
        return first_number(F.transform(cols, lambda c: F.get(cells, c)))

    def mean(months: Column) -> Column:
        return F.when(F.size(months) == 12, F.aggregate(F.transform(months, last_number), F.lit(0.0), lambda total, v: total + v) / 12)

    found = F.transform(
        "years",
        lambda y: F.struct(y["year"].alias("year"), mean(y["months"]).alias("average"), last_number(y["printed"]).alias("printed_average")),
    )
    df = spread_join(coded, per_sheet, SHEET, spread=["row_idx"]).select(*POSITION, "code", "name", F.inline(found))
    return df.filter("average is not null or printed_average is not null")


def layout_shifts(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """How many rows lower than stated each sheet's layout sits: the least ``shift`` that finds a month.

    Every row is tried as header row and as date row; each trial is a small sheet of its own, so all of
    them go through the month map at once.  Sheets without any such shift give no rows.
    """
    starts = F.array_distinct(F.array(_by_layout(layouts, "header_row"), _by_layout(layouts, "date_row")))
    trials = data_sheet_rows(rows, layouts).select("*", F.explode(starts).alias("start")).filter("row_idx > start")
    trials = trials.select(F.struct("source", (F.col("row_idx") - F.col("start")).alias("shift")).alias("source"), "sheet", F.col("start").alias("row_idx"), "cells")
    found = month_map(classify_columns(header_columns(trials, layouts)))
    return found.groupBy("source.source", "sheet").agg(F.min("source.shift").alias("shift"))


def _found_layouts(layouts: Sequence[SheetLayout]) -> list[SheetLayout]:
    """Where ``arrange`` puts the parts of each sheet."""
    return [SheetLayout(layout.sheet, code_col=0, name_col=1, header_row=0, date_row=1, data_row=2) for layout in layouts]


def find_layouts(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """Where each data sheet keeps its parts, judged by its cells alone: ``header_row``, ``date_row``, ``code_col``, ``name_col``.

    The date row has the most cells that name a month.  The row above is the header if it says ``Index`` somewhere, else both
    are one row.  Of the columns left of the first month, the one with the most codes below that row holds the
    codes, and of the others the one with the most words the names.  Sheets without months, codes or names give no rows.
    """
    rows = data_sheet_rows(rows, layouts)
    # Month names, dates and "Index" all have letters, slashes or dashes next to letters or digits; plain numbers have not.
    heads = rows.filter(F.exists("cells", lambda c: c.rlike("(?i)index|[0-9]{4}") & c.rlike("[A-Za-z/-]")))
    is_month = F.transform("cells", lambda c: month_end(c).isNotNull())
    months = F.size(F.filter(is_month, lambda m: m))
    first = (F.array_position(is_month, True) - 1).cast("int")
    says_index = F.exists("cells", lambda c: plain_text(c) == "index")
    dates = heads.groupBy(*SHEET).agg(
        F.max(F.when(months > 0, F.struct(months.alias("n"), (-F.col("row_idx")).alias("row"), first.alias("first")))).alias("date"),
        F.collect_set(F.when(says_index, F.col("row_idx"))).alias("index_rows"),
    ).filter("date is not null")
    date_row = -F.col("date.row")
    header_row = F.when(F.array_contains("index_rows", date_row - 1), date_row - 1).otherwise(date_row)
    dates = dates.select(*SHEET, header_row.alias("header_row"), date_row.alias("date_row"), F.col("date.first").alias("first"))
    # One letter per cell says what the cells hold, so that they need not travel themselves.
    kind = lambda c: F.when(c.rlike(r"^[0-9]+(\.0|\+[0-9]+)?$"), "c").when(c.rlike(r"\p{L}{2}"), "w").when(c.isNotNull(), "x").otherwise("-")
    kinds = rows.select(*POSITION, F.array_join(F.transform("cells", kind), "").alias("kinds"))
    below = spread_join(kinds, dates, SHEET, ["row_idx"]).filter("row_idx > date_row and first > 0")
    left = F.split(F.substring("kinds", F.lit(1), F.col("first")), "")
    cells = below.select(*SHEET, "header_row", "date_row", F.posexplode(left).alias("col", "cell")).filter("cell not in ('-', '')")
    codes, words = F.count_if(F.col("cell") == "c"), F.count_if(F.col("cell") == "w")
    columns = cells.groupBy(*SHEET, "header_row", "date_row", "col").agg(codes.alias("codes"), words.alias("words"))
    columns = columns.groupBy(*SHEET, "header_row", "date_row").agg(F.collect_list(F.struct("codes", "words", "col")).alias("columns"))
    best = lambda columns, count: F.array_max(F.transform(columns, lambda c: F.struct(c[count].alias("n"), (-c["col"]).alias("col"))))
    columns = columns.withColumn("code", best(F.col("columns"), "codes"))
    columns = columns.withColumn("name", best(F.filter("columns", lambda c: c["col"] != -F.col("code.col")), "words"))
    return columns.filter("code.n > 0 and name.n > 0").select(
        *SHEET, "header_row", "date_row", (-F.col("code.col")).alias("code_col"), (-F.col("name.col")).alias("name_col")
    )


def arrange(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Sheet rows moved to one layout (header, dates, then data; code, name, then values) from where ``found`` has them."""
    rows = unpack_cells(spread_join(pack_cells(rows).withColumn("_part", part_of(["row_idx"])), found, SHEET, ["row_idx"]))
    data = F.when(F.col("row_idx") > F.col("date_row"), F.col("row_idx") - F.col("date_row") + 1)
    places = F.array(F.when(F.col("row_idx") == F.col("header_row"), 0), F.when(F.col("row_idx") == F.col("date_row"), 1), data)
    start = F.greatest("code_col", "name_col") + 2
    values = F.slice("cells", start, F.greatest(F.size("cells") - start + 1, F.lit(0)))
    cells = F.concat(F.array(F.get("cells", "code_col"), F.get("cells", "name_col")), values)
    return rows.select(*SHEET, "_part", F.explode(F.array_compact(places)).alias("row_idx"), cells.alias("cells"))


def panel_of_any_layout(rows: DataFrame, layouts: Sequence[SheetLayout] = DATA_SHEETS) -> DataFrame:
    """The long panel of data sheets wherever their rows and columns lie; ``row_idx`` and ``index_col`` are those of ``arrange``."""
    rows, found = arrange(rows, find_layouts(rows, layouts)), _found_layouts(layouts)
    months = month_map(classify_columns(header_columns(rows, found)))
    return long_panel(unpivot_cells(coded_rows(rows, found, keep_cells=True), months))


def long_panel(cells: DataFrame, *more: Column) -> DataFrame:
    """Parsed long panel from ``unpivot_cells``: index and percent change as doubles, never rounded, and ``more`` columns."""
    return cells.select(
        *POSITION,
        "index_col",
        "code",
        "name",
        "date_month",
        to_number(F.col("raw_index")).alias("cpi_index"),
        to_number(F.col("raw_pct")).alias("pct_change"),
        *more,
    )


def invalid_value_cells(cells: DataFrame) -> DataFrame:
    """Value cells of series rows holding text that is not a number; blanks are not listed."""
    index = F.struct(F.col("index_col").alias("col"), F.col("raw_index").alias("raw"))
    pct = F.struct(F.col("pct_col").alias("col"), F.col("raw_pct").alias("raw"))
    return cells.select(*POSITION, F.inline(F.array(index, pct))).filter(F.col("raw").isNotNull() & ~is_number(F.col("raw")))


def grid_repeats(rows: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of copies and whether they disagree."""
    return (
        rows.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("cells").alias("lo"), F.max("cells").alias("hi"))
        .filter(F.col("copies") > 1)
        .select(*POSITION, "copies", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"))
    )
