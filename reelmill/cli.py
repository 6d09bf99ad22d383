"""Run the full ETL job on raw files, or a named query on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from reelmill import queries, sinks
from reelmill.operators import CastError
from reelmill.plans import etl
from reelmill.plans.ratings import HALF_STARS
from reelmill.plans.wiki_rules import TITLE_ID
from reelmill.session import build_session
from reelmill.sinks.database import SETTINGS_PREFIX

_ETL_FLAGS = {
    "json_lines": "the wiki files hold one object per line",
    "strict": "stop before any write if a metadata value is missing or unreadable",
    "strip_budget_citations": "read budgets that a citation mark interrupts",
    "drop_date_conflicts": "drop matches whose release dates lie decades apart",
    "rating_timestamps": "store timestamps in place of epoch seconds",
}


def _run_etl(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    target = args.target or sinks.Database.from_settings(spark)
    if target is None:
        raise SystemExit(
            f"give --target, or set {SETTINGS_PREFIX}.url to load a database"
        )
    options = etl.EtlOptions(
        id_pattern=args.id_pattern,
        rating_scale=None if args.all_rating_values else HALF_STARS,
        **{name: getattr(args, name) for name in _ETL_FLAGS},
    )
    paths = etl.SourcePaths(args.wiki, args.metadata, args.ratings)
    etl.run_etl(spark, paths, target, options).show(truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    result_df = getattr(queries, args.name)(build_session(args.master), args.data_dir)
    (sinks.load_audit(result_df, args.output) if args.output else result_df).show(
        args.rows
    )


def _list_queries(_args: argparse.Namespace) -> None:
    for name in queries.__all__:
        print(f"{name:28}{inspect.getdoc(getattr(queries, name)).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    etl_parser = subparsers.add_parser(
        "etl", help="clean and reconcile raw files, and load three tables"
    )
    etl_parser.set_defaults(run=_run_etl)
    for source, file_format in (
        ("wiki", "JSON"),
        ("metadata", "CSV"),
        ("ratings", "CSV"),
    ):
        etl_parser.add_argument(
            f"--{source}", required=True, help=f"a {file_format} file, folder or glob"
        )
    etl_parser.add_argument(
        "--target", help=f"a folder for Parquet; by default {SETTINGS_PREFIX}.url"
    )
    for name, help_text in _ETL_FLAGS.items():
        etl_parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    etl_parser.add_argument(
        "--id-pattern", default=TITLE_ID, help="a title id in a link: %(default)s"
    )
    etl_parser.add_argument(
        "--all-rating-values",
        action="store_true",
        help="count off-scale ratings as well",
    )

    query_parser = subparsers.add_parser(
        "query", help="run one named query on a folder of Parquet tables"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=queries.__all__, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="replace this Parquet table by the result"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, CastError) as error:
        print(f"reelmill: {error}", file=sys.stderr)
        return 1
    return 0
