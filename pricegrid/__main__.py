"""Command line: run one job over a data folder and write its result as Parquet.

    python -m pricegrid JOB DATA_DIR OUT [--master local[8]]

JOB is any job of ``pricegrid.plans.releases``, ``pricegrid.plans.workbooks`` or
``pricegrid.plans.offices`` (for example ``publish_release_tables`` or ``obs_current_vintage``).
"""

from __future__ import annotations

import argparse
import inspect

from pricegrid.plans import offices, releases, workbooks
from pricegrid.session import build_session


def jobs() -> dict:
    out = {}
    for module in (releases, workbooks, offices):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_table = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and returns_table:
                out[name] = fn
    return out


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="pricegrid", description="Run a price-panel job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("out")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    known[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
