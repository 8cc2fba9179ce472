"""Command line: run a stored-table job, or start the continuous job on a broker.

    python -m tallystream run <job> <tables_dir> <output_dir> [name=value ...]
    python -m tallystream stream <brokers> <topics> <protocol> <group_id> [site_file]
        --checkpoint <checkpoint path> [--table <cell table path>] [--store <module:function>]
        [--interval "2 seconds"] [--period-by record-time | processing-time] [--strict]
        [--allowed-lateness "15 minutes"] [--max-offsets-per-trigger N]
    python -m tallystream table <cell table path> compact | compact-files <new table path>
    python -m tallystream table <cell table path> backfill <tables_dir>
    python -m tallystream jobs

``run`` writes the job's result as Parquet to ``output_dir``. Parameters are passed as
``name=value`` and converted to the type of the job's default (int, float or text).
``stream`` takes the job's launch arguments: four are required and a fifth, the store's site
file, is optional. ``--store`` names a function that takes the site file (or None) and returns
the function that puts a batch's cells into the store, for example
``tallystream.sinks.store:thrift_store``; ``--table`` stores the cells as Parquet. At least one
of them is needed. ``--strict`` stops the job at a record without a value. Topics are split
on commas, repeats collapse. With ``--period-by
processing-time`` each micro-batch is counted on its own, under the time it ran, and the
job keeps no state.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

from tallystream.plans import cells, counting, jobs, launches, monitoring, offsets

JOB_MODULES = [counting, cells, offsets, monitoring, launches, jobs]


def available_jobs() -> dict[str, object]:
    """Every public ``job(spark, tables_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_have_defaults:
                found[name] = fn
    return found


def _convert(fn, pairs: list[str]) -> dict[str, object]:
    signature = inspect.signature(fn)
    out = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature.parameters:
            raise SystemExit(f"unknown parameter {pair!r}; the job takes {list(signature.parameters)[2:]}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(text)
        elif isinstance(default, float):
            out[name] = float(text)
        else:
            out[name] = text
    return out


def run_job(spark: SparkSession, job: str, tables_dir: str, output_dir: str, pairs: list[str]) -> None:
    registry = available_jobs()
    if job not in registry:
        raise SystemExit(f"unknown job {job!r}; see 'python -m tallystream jobs'")
    fn = registry[job]
    fn(spark, tables_dir, **_convert(fn, pairs)).write.mode("errorifexists").parquet(output_dir)


def start_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from tallystream.streaming import (
        Launch,
        StreamSettings,
        start_live_processing_time_job,
        start_untimed_records,
        start_wordcount_stream,
    )

    try:
        launch = Launch.of(args.launch)
    except ValueError as e:
        raise SystemExit(str(e)) from e
    if not args.table and not args.store:
        raise SystemExit("name a cell table with --table, a store with --store, or both")
    store = pkgutil.resolve_name(args.store) if args.store else None
    settings = StreamSettings(
        table_path=args.table,
        checkpoint_path=args.checkpoint,
        trigger=args.interval,
        allowed_lateness=args.allowed_lateness,
        put_cells=store(launch.site_file) if store else None,
        strict=args.strict,
    )
    records = launch.read(spark, args.max_offsets_per_trigger)
    by_record_time = args.period_by == "record-time"
    start = start_wordcount_stream if by_record_time else start_live_processing_time_job
    if by_record_time and args.allowed_lateness:
        aside = f"{args.checkpoint.rstrip('/')}-untimed"
        start_untimed_records(records, f"{aside}/records", f"{aside}/checkpoint", args.interval)
    start(records, settings).awaitTermination()


def maintain_table(spark: SparkSession, args: argparse.Namespace) -> None:
    from tallystream.plans.jobs import backfill_cells
    from tallystream.sinks import CellTable

    table = CellTable(spark, args.path)
    if args.action == "compact":
        table.compact(args.folder)
    elif args.action == "compact-files":
        table.compact_files(args.folder, args.files)
    else:
        backfill_cells(spark, args.folder, table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallystream")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job over stored tables and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("params", nargs="*", help="name=value")
    stream = sub.add_parser("stream", help="start the continuous job on a broker")
    stream.add_argument("launch", nargs="+", help="brokers topics protocol group_id [site_file]")
    stream.add_argument("--table")
    stream.add_argument("--store", help="module:function")
    stream.add_argument("--strict", action="store_true")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default="2 seconds")
    stream.add_argument(
        "--period-by", choices=["record-time", "processing-time"], default="record-time"
    )
    stream.add_argument("--allowed-lateness", default=None)
    stream.add_argument("--max-offsets-per-trigger", type=int, default=None)
    table = sub.add_parser("table", help="maintain a cell table")
    table.add_argument("path")
    table.add_argument("action", choices=["compact", "compact-files", "backfill"])
    table.add_argument("folder", help="the new table, or for backfill the records' folder")
    table.add_argument("--files", type=int)
    sub.add_parser("jobs", help="list the jobs 'run' knows")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(available_jobs().items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"tallystream-{args.command}").getOrCreate()
    if args.command == "run":
        run_job(spark, args.job, args.tables_dir, args.output_dir, args.params)
    elif args.command == "table":
        maintain_table(spark, args)
    else:
        start_stream(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
