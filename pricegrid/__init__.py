"""pricegrid: Spark jobs that turn monthly price-index releases into analysis-ready tables.

Sub-packages:

- ``functions``: column expressions (month tokens, numbers, codes, labels).
- ``sources``: readers for decoded sheet rows, label lookups, uploaded workbooks; CSV and report sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (month map, unpivot, labelling, ranking,
  pivoting, vintages, quality checks).
- ``plans``: end-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``.
- ``streaming``: incremental versions of the ingestion and vintage jobs.
"""

from pricegrid.layouts import DIVISIONS, GROUPS, SheetLayout

__all__ = ["SheetLayout", "GROUPS", "DIVISIONS"]
