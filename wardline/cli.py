"""Command-line interface to run the extraction or a single job, load files and update results."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import ModuleType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wardline.errors import InputError, WardlineError
from wardline.incremental.corrections import FactStore
from wardline.incremental.course import CourseStore
from wardline.incremental.observations import ObservationStore
from wardline.incremental.study_ids import MappingStore
from wardline.operators.drafts import get_summary_patients, build_concept_rules
from wardline.plans.extract import (
    CROSSWALK_VARIANT,
    DEFAULT_PREFIX,
    ExtractOptions,
    IdSource,
    run_extract,
)
from wardline.plans.registry import prepare_registry
from wardline.plans.resumable import ResumableExtract
from wardline.reports.counts import build_aggregate_tables
from wardline.reports.pooling import compute_pooled_outcomes, read_site_summaries
from wardline.session import build_session
from wardline.sources import loaders
from wardline.sources.readers import FILE_FORMATS
from wardline.sources.warehouse import Warehouse
from wardline.streaming.bedside import LiveLatestLabs, LiveVentilationEpisodes
from wardline.streaming.census import LiveCensus
from wardline.streaming.observations import LiveObservations
from wardline.streaming.surveillance import LiveCandidates, LivePositiveTests

logger = logging.getLogger("wardline")

Job = Callable[..., DataFrame]
JOB_MODULES = (
    "plans.jobs",
    "operators.jobs",
    "operators.step_jobs",
    "sinks.jobs",
    "quality.jobs",
    "reports.jobs",
    "analysis.jobs",
    "models.jobs",
)
VARIANTS = {"standard": ExtractOptions(), "crosswalk": CROSSWALK_VARIANT}
STREAMS = {
    "observations": LiveObservations,
    "census": LiveCensus,
    "positive-tests": LivePositiveTests,
    "candidates": LiveCandidates,
    "latest-labs": LiveLatestLabs,
    "ventilation": LiveVentilationEpisodes,
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def available_jobs() -> dict[str, Job]:
    """Return every job that takes a Spark session and a folder of input tables."""
    return discover_jobs(
        *(importlib.import_module(f"wardline.{name}") for name in JOB_MODULES)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(args)
    except (WardlineError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    extract = add_command("extract", _extract)
    resume = add_command("resume", _resume)
    add_command("list", _list)
    run = add_command("run", _run)
    pool = add_command("pool", _pool)
    update = add_command("update", _update)
    stream = add_command("stream", _stream)
    load_parsers = add_command("load-maps", _load_maps), add_command(
        "load-facts", _load_facts
    )

    for cmd_parser in (run, update, stream):
        cmd_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
    for cmd_parser in (resume, update, stream):
        cmd_parser.add_argument(
            "--state", required=True, help="folder that holds the work so far"
        )
    for cmd_parser in (extract, resume, run, stream):
        cmd_parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            required=cmd_parser in (extract, resume),
            help="date or time of the data cut, such as 2021-01-31 or 2021-01-31T18:00",
        )
    for cmd_parser in (extract, resume, run):
        cmd_parser.add_argument(
            "--secret-file", type=Path, help="its text fixes the random numbers"
        )
    for cmd_parser in (extract, resume):
        _add_extract_arguments(cmd_parser)
    for cmd_parser in (run, pool):
        cmd_parser.add_argument(
            "--output", help="new Parquet folder; without it, first rows are printed"
        )
    for cmd_parser in load_parsers:
        cmd_parser.add_argument(
            "--source", required=True, help="folder of the CSV files"
        )
        cmd_parser.add_argument(
            "--store", required=True, help="folder of the loaded tables"
        )

    extract.add_argument(
        "--aggregates", action="store_true", help="save the aggregate tables too"
    )
    extract.add_argument(
        "--show", action="store_true", help="print each table's first rows"
    )
    resume.add_argument(
        "--one-scan", action="store_true", help="one stage for all observations"
    )
    resume.add_argument("--stop-after", help="name of the last stage to run this time")
    run.add_argument("job")
    update.add_argument(
        "result", choices=("observations", "facts", "course", "mapping")
    )
    update.add_argument(
        "--number", type=int, required=True, help="of this load, run or release"
    )
    stream.add_argument("result", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="new files land in <landing>/<table>"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stops when caught up"
    )
    pool.add_argument(
        "exports", nargs="+", help="each site's folder of site-first CSV exports"
    )
    return parser


def _add_extract_arguments(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option(
        "--data",
        help="folder of the input tables; without it, they come from the catalog",
    )
    add_option(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="of the files in --data",
    )
    add_option("--database", help="catalog database of the input tables")
    add_option(
        "--table",
        action="append",
        metavar="INPUT=NAME",
        help="an input's name in the catalog",
    )
    add_option("--store", help="folder of loaded tables, to use before any others")
    add_option("--from-registry", action="store_true", help="derive the cohort first")
    add_option("--variant", choices=VARIANTS, default="standard")
    study_id_group = parser.add_mutually_exclusive_group()
    study_id_group.add_argument(
        "--study-ids", choices=get_args(IdSource), help="overrides the variant's"
    )
    study_id_group.add_argument(
        "--mapping", help="take study numbers from the state of `update mapping`"
    )
    add_option(
        "--strict", action="store_true", help="fail instead of withholding anyone"
    )
    add_option("--output", help="folder for the CSV exports")
    add_option(
        "--standard-names", action="store_true", help="as in LocalPatientSummary.csv"
    )
    add_option("--no-csv", action="store_true", help="write no CSV")
    add_option("--save-tables", action="store_true", help="save catalog tables")
    add_option("--table-prefix", default=DEFAULT_PREFIX, help="of the saved tables")
    add_option(
        "--tables-dir",
        help="folder for their files, in place of Spark's warehouse folder",
    )


def _extract(args: argparse.Namespace) -> None:
    """Run the whole extraction."""
    options = replace(
        _build_extract_options(args),
        save_tables=args.save_tables or args.aggregates,
        show_tables=args.show,
    )
    warehouse = _load_warehouse(args)
    aggregates = (
        build_aggregate_tables(warehouse, args.as_of.date())
        if args.aggregates
        else None
    )
    result = run_extract(warehouse, args.as_of, args.output, options, aggregates)
    for df in result.shown.values():
        df.show(truncate=False)


def _resume(args: argparse.Namespace) -> None:
    """Run the extraction in stages, resuming where a previous run stopped."""
    extract = ResumableExtract(
        _load_warehouse(args),
        args.as_of,
        args.state,
        args.output,
        _build_extract_options(args),
        not args.one_scan,
    )
    extract.run(args.stop_after)


def _list(args: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    descriptions = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in available_jobs().items()
    }
    print(
        "".join(
            f"{name:<30}{description}\n" for name, description in descriptions.items()
        ),
        end="",
    )


def _run(args: argparse.Namespace) -> None:
    """Run one job."""
    job = available_jobs().get(args.job)
    if job is None:
        raise InputError(f"there is no job {args.job!r}; `wardline list` names them")
    kwargs = _build_job_kwargs(job, args.as_of, _read_secret(args))
    _write_or_show(job(build_session(), args.data, **kwargs), args.output)


def _update(args: argparse.Namespace) -> None:
    """Incrementally update a stored result. The facts in --data must be from the new load only."""
    spark = build_session()
    warehouse = Warehouse.from_folder(spark, args.data)
    if args.result == "observations":
        store = ObservationStore(spark, args.state)
        store.merge(
            warehouse.facts,
            args.number,
            warehouse.cohort,
            build_concept_rules(warehouse),
        )
    elif args.result == "facts":
        FactStore(spark, args.state).merge(warehouse.facts, f"load-{args.number}")
    elif args.result == "course":
        course_store = CourseStore(spark, args.state)
        course_store.extend(
            warehouse.cohort, warehouse.stays, warehouse.calendar, args.number
        )
    else:
        MappingStore(spark, args.state).extend(
            get_summary_patients(warehouse), args.number
        )


def _stream(args: argparse.Namespace) -> None:
    """Update a stored result by streaming new files from a landing folder."""
    stream_cls = STREAMS[args.result]
    kwargs = _build_job_kwargs(stream_cls, args.as_of)
    stream = stream_cls(
        Warehouse.from_folder(build_session(), args.data), args.state, **kwargs
    )
    stream.follow(args.landing, args.every).awaitTermination()
    stream.read().show(truncate=False)


def _pool(args: argparse.Namespace) -> None:
    """Pool the monthly outcome counts of several sites' exports."""
    _write_or_show(
        compute_pooled_outcomes(read_site_summaries(build_session(), args.exports)),
        args.output,
    )


def _load_maps(args: argparse.Namespace) -> None:
    """Load a site's settings and mapping tables from CSV, and print each mapping's row count."""
    site_mapping = loaders.load_site_mapping(build_session(), args.source, args.store)
    loaders.list_mappings(site_mapping).groupBy("siteid", "map_name").count().show()


def _load_facts(args: argparse.Namespace) -> None:
    """Load a CSV export of the facts, and print the latest months' control totals."""
    facts = loaders.load_fact_files(build_session(), args.source, args.store)
    loaders.compute_fact_control_totals(facts).orderBy(
        "month_start", ascending=False
    ).show()


def _build_extract_options(args: argparse.Namespace) -> ExtractOptions:
    variant = VARIANTS[args.variant]
    return replace(
        variant,
        study_ids="crosswalk" if args.mapping else args.study_ids or variant.study_ids,
        secret=_read_secret(args),
        on_unmapped="error" if args.strict else "withhold",
        write_csv=not args.no_csv,
        csv_layout=replace(variant.csv_layout, standard_names=args.standard_names),
        save_tables=args.save_tables,
        table_prefix=args.table_prefix,
        tables_dir=args.tables_dir,
    )


def _load_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = build_session()
    if args.data and (args.database or args.table):
        raise InputError("the inputs come either from --data or from the catalog")
    if args.data:
        warehouse = Warehouse.from_folder(spark, args.data, args.format)
    else:
        table_names = dict(entry.partition("=")[::2] for entry in args.table or ())
        warehouse = Warehouse.from_catalog(spark, args.database, **table_names)
    if args.store:
        warehouse = loaders.with_loaded_tables(warehouse, args.store)
    if args.mapping:
        crosswalk = MappingStore(spark, args.mapping).as_crosswalk()
        warehouse = warehouse.with_tables(crosswalk=crosswalk)
    return (
        prepare_registry(warehouse, args.as_of.date())
        if args.from_registry
        else warehouse
    )


def _read_secret(args: argparse.Namespace) -> str | None:
    if args.secret_file is None:
        return None
    secret = (
        args.secret_file.read_text("utf-8").strip()
        if args.secret_file.is_file()
        else ""
    )
    if not secret:
        raise InputError(f"{args.secret_file} is missing or empty")
    return secret


def _build_job_kwargs(
    target: Callable, as_of: datetime | None, secret: str | None = None
) -> dict:
    """Build keyword arguments from the given options, rejecting any `target` does not accept."""
    parameters = inspect.signature(target).parameters
    kwargs = {
        name: value for name, value in (("as_of", as_of), ("secret", secret)) if value
    }
    unsupported = sorted(kwargs.keys() - parameters.keys())
    if unsupported:
        raise InputError(
            f"{target.__name__} does not depend on {' or '.join(unsupported)}"
        )
    if as_of and not isinstance(parameters["as_of"].default, datetime):
        kwargs["as_of"] = as_of.date()
    return kwargs


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
