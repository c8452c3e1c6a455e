"""Run one job from the command line: ``python -m flockroll JOB DATA_DIR [options]``."""

import inspect
import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from flockroll.jobs import get_all_jobs
from flockroll.operators.directory import SearchCriteria
from flockroll.session import build_session
from flockroll.sources.scratch import scratch_space


def searches_from_json(text: str) -> dict[int, SearchCriteria]:
    """Searches given as a JSON list, such as ``[{"contains": {"city": "ton"}}]``, numbered from 1."""
    return {
        search_id: SearchCriteria(**filters)
        for search_id, filters in enumerate(json.loads(text), 1)
    }


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Mapping[int, SearchCriteria]: {"type": searches_from_json, "metavar": "JSON"},
}


def _add_job_arguments(parser: ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        argparse_kwargs = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if argparse_kwargs is None:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **argparse_kwargs)
        else:
            default = datetime.now(UTC).date() if name == "as_of" else parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **argparse_kwargs
            )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters. ``--as-of`` defaults to today."""
    parser = ArgumentParser(
        prog="flockroll", description="Run a job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line, looking it up in ``jobs`` or, by default, the library's catalog."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flockroll").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result_df = job(spark, **args)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
