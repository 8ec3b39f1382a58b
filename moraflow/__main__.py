"""Command line for the scheduled runs: ``python -m moraflow <run> <tables_dir> <out_dir>``."""

from __future__ import annotations

import argparse
import datetime as dt

from moraflow.operators.notices import FINAL_WARNING, TERMINATION
from moraflow.plans import runs
from moraflow.policy import CONF_RUN_INSTANT
from moraflow.session import build_session, shuffle_partitions_for
from moraflow.sources.tables import Tables

RUNS = {
    "import": lambda spark, a: runs.run_import(spark, a.workbooks, a.tables_dir, a.out_dir, importer=a.importer)
    .where("estado != 'vigente'").show(1000, truncate=False),
    "nightly": lambda spark, a: runs.run_nightly(spark, a.tables_dir, a.out_dir, importer=a.importer),
    "morning-queue": lambda spark, a: runs.run_morning_queue(spark, a.tables_dir, a.out_dir),
    "action-log": lambda spark, a: runs.run_action_log(spark, a.tables_dir, a.out_dir),
    "assign": lambda spark, a: runs.run_assignment(spark, a.tables_dir, a.out_dir),
    "live": lambda spark, a: runs.run_live(spark, a.tables_dir, a.out_dir),
    "notices": lambda spark, a: runs.run_notices(spark, a.tables_dir, a.out_dir),
    "warnings": lambda spark, a: runs.run_notices(spark, a.tables_dir, a.out_dir, kinds=(FINAL_WARNING,)),
    "terminations": lambda spark, a: runs.run_notices(spark, a.tables_dir, a.out_dir, kinds=(TERMINATION,)),
}


#: Any of these may be the largest table that a run reads.
LARGE_TABLES = ("pagos", "contactos", "compromisos", "acciones", "reportes_crudos")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="moraflow", description=__doc__)
    parser.add_argument("run", choices=sorted(RUNS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--now", help="run instant, ISO 8601 with offset (default: the current time)")
    parser.add_argument("--workbooks", help="folder of report workbooks, for the import run")
    parser.add_argument("--importer", help="staff name that must be an active admin for an import")
    parser.add_argument("--master", help="Spark master URL; omit under spark-submit")
    args = parser.parse_args(argv)
    if args.run == "import" and not args.workbooks:
        parser.error("import needs --workbooks")
    spark = build_session(args.master)
    spark.conf.set(CONF_RUN_INSTANT, args.now or dt.datetime.now(dt.timezone.utc).isoformat())
    stored = Tables(spark, args.tables_dir)
    size = max(map(stored.bytes_of, LARGE_TABLES))
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(size)))
    RUNS[args.run](spark, args)


if __name__ == "__main__":
    main()
