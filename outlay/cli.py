"""Command-line interface. Run ``python -m outlay --help``, or ``spark-submit outlay/__main__.py`` on a cluster."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from outlay import commands
from outlay.config import CleaningRules, LakeConfig
from outlay.plans.analyses import ANALYSES
from outlay.session import get_cluster_session, get_local_session
from outlay.sources.lake import Lake
from outlay.sources.tables import SAMPLE_SIZE


def _parse_report_year(text: str) -> int | None:
    return None if text == "undated" else int(text)


def _build_lake_options_parser() -> argparse.ArgumentParser:
    defaults = LakeConfig()
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("lake")
    group.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not in the submitted session",
    )
    group.add_argument(
        "--location", help="folder under which the schemas and their tables are kept"
    )
    group.add_argument("--catalog", default=defaults.catalog)
    group.add_argument("--bronze-schema", default=defaults.bronze_schema)
    group.add_argument("--silver-schema", default=defaults.silver_schema)
    group.add_argument("--gold-schema", default=defaults.gold_schema)
    group.add_argument("--table-format", default=defaults.table_format)
    group.add_argument("--checkpoint-folder", help="folder for the progress of streams")
    group.add_argument(
        "--date-format", action="append", help="accepted date format; may be repeated"
    )
    group.add_argument(
        "--fill-blank-remarks",
        action="store_true",
        help="treat blank remarks like missing ones",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    input_opts, year_opts, table_opts, trigger_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument("input_folder", help="folder with the CSV reports")
    year_opts.add_argument(
        "--years",
        nargs="+",
        type=_parse_report_year,
        help="replace only these years, or 'undated'",
    )
    table_opts.add_argument("layer", choices=commands.LAYERS)
    table_opts.add_argument("table", nargs="?", default="expenses")
    trigger_opts.add_argument(
        "--every", help="keep running at an interval like '5 minutes'"
    )

    parser = argparse.ArgumentParser(
        prog="outlay",
        description="Layered expense analytics on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.set_defaults(input_folder=None)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, action: Callable, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            parents=[*parent_parsers, _build_lake_options_parser()],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("check", commands.check_reports, input_opts)
    add_command("run", commands.run_pipeline, input_opts, year_opts)
    add_command("bronze", commands.load_bronze, input_opts, year_opts)
    silver = add_command("silver", commands.build_silver, year_opts)
    silver.add_argument(
        "--strict",
        action="store_true",
        help="publish only years without unreadable cells",
    )
    add_command("gold", commands.publish_gold, year_opts)
    backfill = add_command("backfill", commands.backfill, input_opts)
    backfill.add_argument(
        "--name", required=True, help="the run to start or to continue"
    )
    backfill.add_argument(
        "--max-steps", type=int, help="stop after this many years of silver or gold"
    )
    load = add_command("load", commands.load_year_reports)
    load.add_argument("paths", nargs="+", help="CSV files with a header")
    load.add_argument(
        "--year", type=int, required=True, help="the report year that they replace"
    )
    add_command("append", commands.append_reports, input_opts)
    add_command("restate", commands.restate_reports, input_opts)
    add_command("correct", commands.apply_corrections).add_argument(
        "path", help="Parquet files with the corrections"
    )
    add_command("reconcile", commands.reconcile)
    add_command("verify", commands.verify_table, table_opts).add_argument(
        "--rows", type=int, default=SAMPLE_SIZE
    )
    add_command("compact", commands.compact_table, table_opts)
    add_command("repair", commands.repair_table, table_opts)
    add_command("views", commands.publish_views, table_opts)
    analyse = add_command("analyse", commands.publish_analyses)
    analyse.add_argument(
        "names",
        nargs="+",
        choices=ANALYSES,
        metavar="NAME",
        help="one of the analyses below",
    )
    analyse.epilog = "analyses:\n" + "\n".join(
        f"  {name:30}{analysis.purpose}" for name, analysis in ANALYSES.items()
    )
    star = add_command("star", commands.load_star, input_opts)
    star.add_argument(
        "--load",
        type=int,
        required=True,
        help="the load's number; applying it again changes nothing",
    )
    add_command("watch", commands.watch_reports, input_opts, trigger_opts)
    stream = add_command("stream", commands.run_stream, trigger_opts)
    stream.add_argument("job", choices=commands.STREAMING_JOBS)
    stream.add_argument(
        "folder", help="folder in which the job's rows arrive as Parquet files"
    )
    add_command("export", commands.export_silver).add_argument(
        "folder", help="a new or empty folder, or an earlier export"
    )
    return parser


def _build_config(args: argparse.Namespace) -> LakeConfig:
    return LakeConfig(
        input_folder=args.input_folder,
        catalog=args.catalog,
        bronze_schema=args.bronze_schema,
        silver_schema=args.silver_schema,
        gold_schema=args.gold_schema,
        table_format=args.table_format,
        location=args.location,
        checkpoint_folder=args.checkpoint_folder,
        cleaning=CleaningRules(
            date_formats=tuple(args.date_format or CleaningRules.date_formats),
            blank_remarks_are_missing=args.fill_blank_remarks,
        ),
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command in the given session or a new one. Return 0 on success or 1 on a data quality error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    spark = spark or (
        get_local_session(args.local) if args.local else get_cluster_session()
    )
    try:
        args.action(Lake.open(spark, _build_config(args)), args)
    except commands.DataQualityError as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0
