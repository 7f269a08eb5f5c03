"""Command-line interface: ``python -m tallyport JOB DATA_DIR [--work WORK_DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyport.catalog import get_entry_points
from tallyport.session import build_session, checkpointed
from tallyport.sources.workspace import FORMAT_OPTIONS, log


def year_list(text: str) -> list[int]:
    """Parse years and inclusive year ranges such as ``2015-2017,2020``."""
    ranges = [[int(year) for year in part.split("-")] for part in text.split(",")]
    return sorted(
        {year for bounds in ranges for year in range(bounds[0], bounds[-1] + 1)}
    )


def name_list(text: str) -> list[str]:
    return text.split(",")


def figure_list(text: str) -> dict[str, int]:
    """Parse name-value pairs such as ``rows_fact_trade=1000,rows_dim_partner=7``."""
    return {
        name: int(value)
        for name, value in (pair.split("=") for pair in text.split(","))
    }


# Parsers for options that are neither plain strings nor boolean flags.
_OPTION_TYPES = {
    "years": year_list,
    "reporters": name_list,
    "by": name_list,
    "keys": name_list,
    "tables": name_list,
    "expected": figure_list,
    "year": int,
    "top": int,
    "files_per_arrival": int,
}


class _FailureDetector(logging.Handler):
    """Logging handler that records whether a job logged an error, such as a ``FAIL`` result."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.failed = False

    def emit(self, record: logging.LogRecord) -> None:
        self.failed = True


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per entry point and an option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="tallyport", description="Run a job or a report."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_entry_points().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="folder of the input tables; never written to"
        )
        subparser.add_argument(
            "--work", dest="work_dir", help="folder of the warehouse to maintain"
        )
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is not param.KEYWORD_ONLY:
                continue
            flag = f"--{param.name.replace('_', '-')}"
            if param.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=_OPTION_TYPES.get(param.name, str),
                    default=argparse.SUPPRESS,
                    required=param.default is param.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if it logs or returns a failed check, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format, num_rows = map(
        options.pop, ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    failure_detector = _FailureDetector()
    log.addHandler(failure_detector)
    try:
        result = get_entry_points()[job_name](build_session(), **options)
    finally:
        log.removeHandler(failure_detector)
    failed = failure_detector.failed
    if "result" in result.columns:
        result = checkpointed(result)
        failed |= not result.filter("result = 'FAIL'").isEmpty()
    if output_path:
        result.write.save(output_path, file_format, **FORMAT_OPTIONS[file_format])
    else:
        result.show(num_rows, truncate=False)
    return int(failed)
