"""Names of wide-report columns."""

from __future__ import annotations


def label_column_name(label: str) -> str:
    """Column name of a short label: lower-cased, spaces as underscores (``Hot drinks`` -> ``hot_drinks``)."""
    return label.lower().replace(" ", "_")
