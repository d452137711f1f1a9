"""Command-line interface for the daily quality run, named queries, streaming jobs and CSV ingestion."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

import loanlens
from loanlens.extracts.controls import audit_files
from loanlens.extracts.reading import ingest_extracts
from loanlens.plans.quality_run import run_quality_job
from loanlens.quality.catalogue import load_catalogue
from loanlens.quality.grading import GRADES
from loanlens.quality.standard import STANDARD_CHECKS
from loanlens.quality.suite import Run
from loanlens.registry import AREAS, QUERIES, STREAM_JOBS, get_area_queries
from loanlens.schemas import DQ_RULES, RAW_LOANS, TABLES
from loanlens.session import start_session
from loanlens.sources.text_lines import read_lines
from loanlens.streaming.exposure import LiveSectorExposure
from loanlens.streaming.feeds import read_parquet_stream
from loanlens.synthetic.defects import inject_defects
from loanlens.synthetic.portfolio import generate_loans

# Exit code for a run whose verdict is at or above the --fail-on severity.
EXIT_CHECKS_FAILED = 3

_QUERY_OPTIONS = ("folder", "seed")
_MAX_DISPLAY_ROWS = 20
_MAX_DISPLAY_CHARS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if usage_error := _get_usage_error(arguments):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _list_queries(arguments: Namespace) -> None:
    """List the named queries."""
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:29}{inspect.getdoc(query).splitlines()[0]}")


def _run_pipeline(arguments: Namespace) -> int:
    """Store a load, check it, log the results, write the report and export the dashboard datasets."""
    spark = _get_or_create_session()
    run = _resolve_run(arguments)
    if arguments.loans:
        loans = spark.read.parquet(arguments.loans)
    else:
        synthetic_loans = generate_loans(
            spark, arguments.records, run.checked_at.date(), arguments.seed
        )
        loans = inject_defects(synthetic_loans, arguments.seed).rows
    checks = list(STANDARD_CHECKS)
    if arguments.rules:
        input_schema = StructType(
            [field for field in RAW_LOANS if field.name in loans.columns]
        )
        checks += load_catalogue(
            spark.read.schema(DQ_RULES).parquet(arguments.rules), input_schema
        ).checks.values()

    outputs = run_quality_job(loans, arguments.folder, run, checks)
    verdict = outputs.report.overall
    print(
        f"run {run.run_id}: {verdict}",
        outputs.report.path,
        *outputs.exports.values(),
        sep="\n",
    )
    return (
        EXIT_CHECKS_FAILED
        if arguments.fail_on
        and GRADES.index(verdict) >= GRADES.index(arguments.fail_on)
        else 0
    )


def _run_query(arguments: Namespace) -> None:
    """Run a named query on the tables of a data folder, and show or save its result."""
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if "run" in inspect.signature(query).parameters:
        options["run"] = _resolve_run(arguments)
    result = query(_get_or_create_session(), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, _MAX_DISPLAY_CHARS)


def _run_streaming_job(arguments: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that land in a folder."""
    spark = _get_or_create_session()
    job = STREAM_JOBS[arguments.name](spark, arguments.folder)
    if isinstance(job, LiveSectorExposure):
        job.open_with(spark.read.schema(RAW_LOANS).parquet(arguments.loans))
    stream = read_parquet_stream(
        spark, arguments.source, TABLES[job.input_table], arguments.files_per_batch
    )
    if arguments.every is None:
        job.catch_up(stream).show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)
    else:
        job.start(
            stream, processingTime=f"{arguments.every} seconds"
        ).awaitTermination()


def _import_csv(arguments: Namespace) -> None:
    """Read delivered CSV files into a loan table and a quarantine, and show the files with the most bad lines."""
    lines = read_lines(_get_or_create_session(), arguments.source)
    loans, quarantine = ingest_extracts(lines, arguments.folder)
    print(f"{loans.count()} lines accepted, {quarantine.count()} rejected")
    audit_files(lines).orderBy(
        "bad_shape_lines", "bad_number_lines", ascending=False
    ).show(_MAX_DISPLAY_ROWS, False)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _resolve_run(arguments: Namespace) -> Run:
    return (
        Run(arguments.run_id, arguments.at) if arguments.run_id else Run.starting_now()
    )


def _get_usage_error(arguments: Namespace) -> str | None:
    """Return an error message if the option combination is invalid, so the CLI can fail before Spark starts."""
    provided = {name for name, value in vars(arguments).items() if value is not None}
    if len(provided & {"run_id", "at"}) == 1:
        return "--run-id and --at identify a run together; give both or neither"
    if arguments.command is _run_streaming_job and (
        STREAM_JOBS[arguments.name] is LiveSectorExposure
    ) != ("loans" in provided):
        return "stream_sector_exposure needs --loans, and no other job takes it"
    if arguments.command is _run_query:
        query_params = inspect.signature(QUERIES[arguments.name]).parameters
        for option in sorted(provided & {*_QUERY_OPTIONS, "run_id"}):
            if option.removesuffix("_id") not in query_params:
                return f"{arguments.name} takes no --{option.replace('_', '-')}"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanlens", description=loanlens.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)

    run = add_command("run", _run_pipeline)
    run.add_argument(
        "--folder",
        required=True,
        help="where the store, the reports and the exports are kept",
    )
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--loans", metavar="PATH", help="the load to check, as Parquet")
    source.add_argument(
        "--records",
        type=int,
        help="check so many synthetic loans with planted defects instead",
    )
    run.add_argument(
        "--seed", type=int, default=42, help="the seed of the synthetic loans"
    )
    run.add_argument(
        "--rules", metavar="PATH", help="a Parquet table of further rules to check"
    )
    run.add_argument(
        "--fail-on",
        choices=GRADES[1:],
        help=f"exit with {EXIT_CHECKS_FAILED} on this verdict or a worse one",
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command list"
    )
    query.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each table as <name>.parquet",
    )
    query.add_argument("--folder", help="where a job that stores something keeps it")
    query.add_argument("--seed", type=int, help="for a job that draws at random")
    query.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    query.add_argument(
        "--show",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        metavar="ROWS",
        help="rows to print otherwise",
    )

    for command in (run, query):
        command.add_argument(
            "--run-id",
            help="the id of a quality run; repeat it to finish one that stopped",
        )
        command.add_argument(
            "--at",
            type=datetime.fromisoformat,
            metavar="TIME",
            help="the time of that run, in UTC",
        )

    watch = add_command("watch", _run_streaming_job)
    watch.add_argument(
        "name", choices=STREAM_JOBS, metavar="NAME", help=", ".join(STREAM_JOBS)
    )
    watch.add_argument(
        "--source", required=True, metavar="FOLDER", help="where the files land"
    )
    watch.add_argument(
        "--folder", required=True, help="where the job keeps its checkpoint and tables"
    )
    watch.add_argument(
        "--loans", metavar="PATH", help="the opening book, for stream_sector_exposure"
    )
    watch.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        metavar="N",
        help="the most files in a batch",
    )
    watch.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, catch up and stop",
    )

    import_csv = add_command("import-csv", _import_csv)
    import_csv.add_argument(
        "--source",
        required=True,
        metavar="PATH",
        help="a CSV file, a folder or a pattern",
    )
    import_csv.add_argument(
        "--folder", required=True, help="where the two tables are written"
    )
    return parser
