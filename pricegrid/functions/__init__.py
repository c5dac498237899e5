"""Column expressions; every one is a built-in Spark expression, so it stays inside codegen."""

from pricegrid.functions.cells import NUMBER_PATTERN, is_number, normalize_code, to_number
from pricegrid.functions.labels import label_column_name
from pricegrid.functions.months import month_end, month_label, month_start

__all__ = [
    "NUMBER_PATTERN",
    "is_number",
    "to_number",
    "normalize_code",
    "month_end",
    "month_start",
    "month_label",
    "label_column_name",
]
