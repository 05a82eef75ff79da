"""Parse the arguments, run one command, and display or write its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from forecourt.cli import loading, reporting, streams, upkeep
from forecourt.cli.options import Run
from forecourt.plans.inputs import MissingInput
from forecourt.session import build_session
from forecourt.sources.scratch import clear_scratch

COMMANDS = (*loading.COMMANDS, *reporting.COMMANDS, *upkeep.COMMANDS, *streams.COMMANDS)

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt",
        description="Lake, warehouse and reporting jobs for a car dealership.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job, options, epilog in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=MAX_DISPLAY_ROWS, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Invalid arguments exit before Spark starts; a failed job exits with an error."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = args.job(Run(spark, args))
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=40)
    except MissingInput as error:
        parser.error(str(error))
    finally:
        clear_scratch(spark)
