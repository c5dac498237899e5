"""Positional layouts of the two data sheets and the parameters of the two wide reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SheetLayout:
    """Where a data sheet keeps its parts; all positions are 0-based.

    ``header_row`` holds the column headers (``Index``, ``%``, month names), ``date_row`` the month
    tokens (it may be the same row), data rows start at ``data_row``.  Value columns start right
    after the code and name columns.
    """

    sheet: str
    code_col: int
    name_col: int
    header_row: int
    date_row: int
    data_row: int

    @property
    def first_value_col(self) -> int:
        return max(self.code_col, self.name_col) + 1


# Sheet names are matched exactly; both end in a space.
GROUPS = SheetLayout("cpi - by Major Groups ", code_col=0, name_col=2, header_row=5, date_row=5, data_row=6)
DIVISIONS = SheetLayout(
    "cpi - data by major division ", code_col=0, name_col=2, header_row=2, date_row=3, data_row=4
)
DATA_SHEETS = (GROUPS, DIVISIONS)


@dataclass(frozen=True)
class ReportSpec:
    """A wide report: first and last pinned labels and the codes kept out of the ranking."""

    name: str
    first: str
    last: str
    exclude: tuple[str, ...]


# The groups report pins the all-items index first and the combined 12+13 group last; group 02 is
# left out for its extreme values and groups 12 and 13 because 12+13 covers them.
GROUPS_REPORT = ReportSpec("groups", "All items", "Miscellaneous", ("0999", "02", "12", "13", "12+13"))
# The foods report pins the food-group total first and the ready-meals series last.
FOODS_REPORT = ReportSpec("foods", "All food and drink", "Other food products", ("01", "0119"))

# The all-items index covers these groups of the groups sheet; 12+13 stands for 12 and 13.
ALL_ITEMS_CODE = "0999"
MAJOR_GROUPS = (*(f"{i:02}" for i in range(1, 12)), "12+13")

# The food table takes this code from the groups sheet and the food codes of this prefix and
# length from the divisions sheet.
FOOD_TOTAL_CODE = "01"
FOOD_PREFIX = "01"
FOOD_CODE_LENGTH = 4
