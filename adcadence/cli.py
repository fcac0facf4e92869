"""Command-line interface: ``python -m adcadence JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from adcadence.catalog import JOBS, Job
from adcadence.plans.ads.reconciled import ReconciliationFailed
from adcadence.plans.feeds.loading import FilesRefused
from adcadence.session import build_session
from adcadence.sources.store import SchemaChanged
from adcadence.sources.tables import BadExport
from adcadence.streaming.batches import CheckpointMismatch, Pace

_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "*"},
}
_USER_FACING_ERRORS = (
    BadExport,
    CheckpointMismatch,
    FileNotFoundError,
    FilesRefused,
    ReconciliationFailed,
    SchemaChanged,
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the selected job and return the exit code."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    num_rows = options.pop("show")
    if "every" in options:
        options["pace"] = Pace(*map(options.pop, ("max_bytes", "max_files", "every")))
    try:
        result_df = job(build_session(), **options)
    except _USER_FACING_ERRORS as error:
        print(f"{job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adcadence", description="Run an ad or activity job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise, print this many rows"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    add_option = parser.add_argument
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if isinstance(default, Pace):
            add_option(
                "--max-bytes", type=int, default=default.max_bytes, help="per batch"
            )
            add_option(
                "--max-files", type=int, help="per batch, in place of --max-bytes"
            )
            add_option(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
        elif name == "out_dir":
            add_option("--out-dir", required=True, help="folder for the stored tables")
        elif default is not parameter.empty:
            type_kwargs = _OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {})
            flag = "--" + name.replace("_", "-")
            add_option(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )
