"""Command-line interface: ``python -m tendermart <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.catalog import discover_entry_points
from tendermart.plans.ingest.all_sources import SOURCES
from tendermart.scope import Lookback, RollingLookback, today
from tendermart.session import build_session


def _parse_date(text: str) -> date | None:
    return None if text == "today" else date.fromisoformat(text)


# argparse settings for each entry point parameter, or each field of a dataclass parameter.
_OPTIONS = {
    "warehouse_dir": {"help": "warehouse to continue or create; by default a new one"},
    "output_dir": {"help": "folder of the exported report; by default a new one"},
    "report_day": {
        "type": _parse_date,
        "help": "the day to report for, as yyyy-MM-dd; by default today",
    },
    "start_day": {"type": date.fromisoformat, "help": "the report day to start from"},
    "responses_dir": {
        "help": "folder with a subfolder of saved JSON files for each feed"
    },
    "months": {"type": int, "help": "length of the lookback"},
    "window_months": {"type": int, "help": "length of each trailing window"},
    "focus": {"help": "tax number of the company that the report is for"},
    "stir": {"help": "tax number of the company"},
    "stirs": {"nargs": "+", "help": "tax numbers of the companies"},
    "peers": {"nargs": "*", "help": "tax numbers of the companies to compare it with"},
    "terms": {"nargs": "+", "help": "pieces of names to look for"},
    "limit": {"type": int, "help": "length of the ranking"},
    "min_cost": {"type": int, "help": "cost above which a tender is big"},
    "latest_only": {
        "action": "store_true",
        "help": "count only each company's last rating day",
    },
    "source": {"choices": SOURCES, "help": "feeds to load"},
    "queue_length": {
        "type": int,
        "help": "number of companies whose rating sheets to take",
    },
    "min_similarity": {
        "type": float,
        "help": "share of trigrams that two names must share",
    },
    "iterations": {"type": int, "help": "how often scores are passed on"},
    "count": {"type": int, "help": "number of segments"},
    "horizon": {"type": int, "help": "months to forecast"},
    "every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "max_files_per_batch": {"type": int, "help": "files to take in one micro-batch"},
    "expire_after": {
        "type": int,
        "help": "batches after which the stream frees what it replaced",
    },
}

# Results are unordered, so they are sorted for display by whichever of these columns they have.
_DISPLAY_SORT_COLUMNS = (
    "sheet",
    "section",
    "term",
    "company_stir",
    "as_of_month",
    "place",
    "rank_wins",
    "rank_by_wins",
)


def _get_keyword_defaults(job: Callable) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _iter_option_defaults(job: Callable) -> Iterator[tuple[str, object]]:
    for name, default in _get_keyword_defaults(job).items():
        yield from (
            vars(default).items()
            if dataclasses.is_dataclass(default)
            else [(name, default)]
        )


def _build_job_kwargs(job: Callable, options: dict[str, object]) -> dict[str, object]:
    use_current_date = options.get("report_day") is None
    options = {**options, "report_day": options.get("report_day") or today()}

    def resolve_argument(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            is_rolling = use_current_date and isinstance(default, Lookback)
            arg_type = RollingLookback if is_rolling else type(default)
            return arg_type(**{field: options[field] for field in vars(default)})
        return options[name]

    return {
        name: resolve_argument(name, default)
        for name, default in _get_keyword_defaults(job).items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tendermart", description="Tender market analytics."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_entry_points().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of input tables, or a warehouse made from it"
        )
        for option, default in _iter_option_defaults(job):
            flag = "--" + option.replace("_", "-")
            default = None if option == "report_day" else default
            command.add_argument(flag, default=default, **_OPTIONS[option])
        command.add_argument("--show", type=int, default=50, help="rows to print")
        command.add_argument(
            "--save", metavar="DIR", help="write the whole result to a new folder"
        )
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def _save(df: DataFrame, output_dir: str, file_format: str) -> None:
    if file_format == "csv":
        array_columns = [
            name for name, data_type in df.dtypes if data_type.startswith("array")
        ]
        df = df.withColumns({name: F.to_json(name) for name in array_columns})
    df.write.format(file_format).option("header", True).save(output_dir)


def _show(df: DataFrame, title: str, limit: int) -> None:
    if title:
        print(title)
    sort_columns = [
        name for name in _DISPLAY_SORT_COLUMNS if name in df.columns
    ] + df.columns[:2]
    df.orderBy(sort_columns).show(limit, truncate=60)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tendermart").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_kwargs(options.job, vars(options))
        result = options.job(spark or build_session(), options.data_dir, **job_kwargs)
    except ValueError as exc:
        parser.error(str(exc))
    for section, df in result.items() if isinstance(result, dict) else [("", result)]:
        if options.save:
            _save(df, f"{options.save}/{section}", options.format)
        else:
            _show(df, section, options.show)
