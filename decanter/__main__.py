"""Command line: ``python -m decanter JOB --tables DIR --out DIR [--on-error fail]``.

``python -m decanter summary_from_text --sales FILE... --out DIR`` runs the chain of
text jobs and needs no tables.

Runs one job from :mod:`decanter.plans.runs` on a Spark session taken from
the launcher (``spark-submit``) or a local one, and prints its report.
"""

from __future__ import annotations

import argparse
import inspect
import json

from decanter.plans import text_jobs
from decanter.plans.batch import ARCHIVE_TABLE, LABELS_TABLE, SALES_TABLE
from decanter.plans.runs import RUNS
from decanter.session import build_session
from decanter.sources.lines import store_text_lines

TEXT_CHAIN = "summary_from_text"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="decanter", description="Run one retail sales job.")
    parser.add_argument("job", choices=sorted([*RUNS, TEXT_CHAIN]))
    parser.add_argument("--tables", help="folder holding liquor_csv.parquet, label_tsv.parquet, enriched_tsv.parquet; text files given below are stored there first")
    parser.add_argument("--sales", nargs="+", help="comma-separated sale files to store as liquor_csv.parquet")
    parser.add_argument("--labels", nargs="+", help="tab-separated label files to store as label_tsv.parquet")
    parser.add_argument("--archive", nargs="+", help="tab-separated joined lines to store as enriched_tsv.parquet")
    parser.add_argument("--out", required=True, help="output folder (or keyed table folder for merges)")
    parser.add_argument("--on-error", choices=("continue", "fail"), default="continue")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    needed = args.sales if args.job == TEXT_CHAIN else args.tables
    if not needed:
        parser.error(f"{args.job} needs {'--sales' if args.job == TEXT_CHAIN else '--tables'}")
    spark = build_session(args.master, app_name=f"decanter-{args.job}")
    if args.job == TEXT_CHAIN:
        print(json.dumps({"job": args.job, **text_jobs.run_chain(spark, args.sales, args.out)}))
        return
    for path, table in ((args.sales, SALES_TABLE), (args.labels, LABELS_TABLE), (args.archive, ARCHIVE_TABLE)):
        if path:
            store_text_lines(spark, path, f"{args.tables}/{table}")
    run = RUNS[args.job]
    kwargs = {"on_error": args.on_error} if "on_error" in inspect.signature(run).parameters else {}
    report = run(spark, args.tables, args.out, **kwargs)
    print(json.dumps({"job": args.job, **report}, default=str))


if __name__ == "__main__":
    main()
