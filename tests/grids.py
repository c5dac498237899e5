"""Small hand-made sheets for the tests; every cell value is invented."""

from pricegrid.layouts import DIVISIONS, GROUPS

SCHEMA = "source string, sheet string, row_idx int, cells array<string>"


def groups_sheet(source="book-a", header=("Dec.2022", "Jan 2023", "% Change"), rows=None):
    rows = rows if rows is not None else [
        ["0999", None, "Total", "100.0", "102.0", "2.0"],
        ["12+13", None, "Other", "80.0", "-"],
    ]
    out = [(source, GROUPS.sheet, 0, ["Title"]), (source, GROUPS.sheet, 5, [None, None, None, *header])]
    out += [(source, GROUPS.sheet, 6 + i, r) for i, r in enumerate(rows)]
    return out


def divisions_sheet(source="book-a", header=("Index", "Index", "%"), dates=("2022-12-01", "2023-01-01", None), rows=None):
    rows = rows if rows is not None else [
        ["0999", None, "Total", "100.0", "102.0", "2.0"],
        ["0111", None, "Grain", "50.0", "55.0", "10.0"],
        [None, None, "A note"],
    ]
    out = [
        (source, DIVISIONS.sheet, 0, ["Title"]),
        (source, DIVISIONS.sheet, 2, [None, None, None, *header]),
        (source, DIVISIONS.sheet, 3, [None, None, None, *dates]),
    ]
    out += [(source, DIVISIONS.sheet, 4 + i, r) for i, r in enumerate(rows)]
    return out
