"""Command line: load extracts, refresh the warehouse, and serve the dashboard.

    python -m salesmart load      --extracts DIR --source DIR
    python -m salesmart refresh   --source DIR --warehouse DIR [--missing-office keep]
    python -m salesmart dashboard --warehouse DIR --out PATH [report options]
    python -m salesmart export    --warehouse DIR --out DIR  [report options]
    python -m salesmart checks    --source DIR --out DIR
    python -m salesmart job NAME  --source DIR --out DIR

Report options: --view annual|semi|quarterly, --date-from, --date-to, --country,
--period Q1|Q2|Q3|Q4|H1|H2|Y (of every year, or of the one given with --year).
Run under ``spark-submit`` on a cluster, or pass ``--master local[8]``.
"""

from __future__ import annotations

import argparse
import json
import sys

from salesmart.operators.reports import ReportParams
from salesmart.session import build_session


def _params(args: argparse.Namespace) -> ReportParams:
    return ReportParams(
        view=args.view,
        date_from=args.date_from,
        date_to=args.date_to,
        country=args.country,
        named_period=args.period,
        period_year=args.year,
    )


def _report_options(p: argparse.ArgumentParser) -> None:
    p.add_argument("--view", default="annual")
    p.add_argument("--date-from", default=None)
    p.add_argument("--date-to", default=None)
    p.add_argument("--country", default="all")
    p.add_argument("--period", choices=("Q1", "Q2", "Q3", "Q4", "H1", "H2", "Y"), default=None)
    p.add_argument("--year", type=int, default=None)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("load", help="load raw extracts into the source tables")
    p.add_argument("--extracts", required=True)
    p.add_argument("--source", required=True)

    p = sub.add_parser("refresh", help="rebuild the warehouse from the source tables")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--missing-office", choices=("fail", "keep"), default="fail")

    p = sub.add_parser("dashboard", help="write the dashboard JSON document")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True)
    _report_options(p)

    p = sub.add_parser("export", help="write each dashboard report as JSON lines")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True)
    _report_options(p)

    p = sub.add_parser("checks", help="write the data-quality audits of the source tables")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("job", help="run one named job over a source folder and write its rows")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "load":
        from salesmart.sources.load import load_operational_tables

        for row in load_operational_tables(spark, args.extracts, args.source).collect():
            print(json.dumps(row.asDict()))
    elif args.command == "refresh":
        from salesmart.plans.refresh import DimensionCheckFailed, refresh_warehouse
        from salesmart.sources.tables import Sources

        try:
            report = refresh_warehouse(spark, Sources(spark, args.source).all(), args.warehouse, args.missing_office)
        except DimensionCheckFailed as failed:
            for v in failed.violations:
                print(json.dumps(dict(zip(("table_name", "column_name", "rule", "n"), v))), file=sys.stderr)
            return 2
        for name, rows in report.counts:
            print(json.dumps({"table_name": name, "rows_written": rows}))
        for v in report.violations:
            print(json.dumps(dict(zip(("table_name", "column_name", "rule", "n"), v))), file=sys.stderr)
    elif args.command == "dashboard":
        from salesmart.plans.dashboard import dashboard_document, warehouse_reports, write_document

        write_document(spark, dashboard_document(warehouse_reports(spark, args.warehouse, _params(args))), args.out)
    elif args.command == "export":
        from salesmart.plans.dashboard import export_reports, warehouse_reports

        for name, rows in export_reports(warehouse_reports(spark, args.warehouse, _params(args)), args.out):
            print(json.dumps({"dataset": name, "rows": rows}))
    elif args.command == "checks":
        from salesmart.plans import jobs
        from salesmart.sources.export import write_json_lines

        for name in ("source_quality_audit", "data_rules_audit", "check_columns_source", "check_foreign_keys"):
            rows = write_json_lines(getattr(jobs, name)(spark, args.source), f"{args.out.rstrip('/')}/{name}")
            print(json.dumps({"check": name, "rows": rows}))
    elif args.command == "job":
        from salesmart.plans import jobs
        from salesmart.sources.export import write_json_lines

        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        print(json.dumps({"job": args.name, "rows": write_json_lines(job(spark, args.source), args.out)}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
