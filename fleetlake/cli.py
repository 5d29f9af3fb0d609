"""CLI entry point: `python -m fleetlake JOB DATA_DIR [options]`. Options come from the job's keyword parameters."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime

from fleetlake.catalog import Job, all_jobs
from fleetlake.session import build_session
from fleetlake.streaming.runner import StreamOptions

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type = option.annotation
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    common_kwargs = {"default": option.default, "help": "default: %(default)s"}
    if option_type is StreamOptions:
        subparser.add_argument(
            "--every-seconds",
            type=float,
            help="keep running at this interval; default: one pass",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
    elif option_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif typing.get_origin(option_type) is Sequence:
        (item_type,) = typing.get_args(option_type)
        subparser.add_argument(
            flag, nargs="+", type=_PARSERS.get(item_type, item_type), **common_kwargs
        )
    else:
        subparser.add_argument(
            flag, type=_PARSERS.get(option_type, option_type), **common_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlake", description="Run one job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds <table>.parquet")
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: %(default)s"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    if hasattr(args, "files_per_batch"):
        args.pace = StreamOptions(args.every_seconds, args.files_per_batch)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(build_session(), args.data_dir, **options)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show, truncate=80)
