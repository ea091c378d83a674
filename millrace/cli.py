"""Command-line interface. Each job in ``millrace.plans`` is a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from millrace import plans
from millrace.ingest.uploads import MalformedCsv
from millrace.quality.data_tests import DataTestsFailed
from millrace.session import build_session

log = logging.getLogger("millrace")

Job = Callable[..., DataFrame]

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs defined under ``millrace.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql"):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job from ``offered`` (default: ``discover_jobs()``). Return exit code 1 if the job finds invalid data."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, num_rows, output_path = (
        options.pop(name) for name in ("job", "show", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (DataTestsFailed, MalformedCsv) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description="Run a Millrace job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder instead"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI argument for a job parameter, skipping unsupported types. Mappings are passed as JSON objects."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type in _PARSERS:
        kwargs = {"type": _PARSERS[param_type]}
    elif get_origin(param_type) is Sequence and get_args(param_type)[0] in _PARSERS:
        kwargs = {"type": _PARSERS[get_args(param_type)[0]], "nargs": "*"}
    elif get_origin(param_type) is Mapping:
        kwargs = {
            "type": _make_mapping_parser(get_args(param_type)[1]),
            "metavar": "JSON",
        }
    else:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)


def _make_mapping_parser(value_type: type) -> Callable[[str], dict]:
    def deserialize(value: object, target_type: type) -> object:
        if isinstance(value, list) and get_origin(target_type) is Sequence:
            return [deserialize(item, *get_args(target_type)) for item in value]
        return target_type(**value) if isinstance(value, dict) else value

    def mapping(text: str) -> dict:
        return {
            key: deserialize(value, value_type)
            for key, value in json.loads(text).items()
        }

    return mapping
