"""The named queries of this package, and their definitions in SQL.

Most queries have a `<name>.sql` file beside their code. It states the same result in plain DuckDB
SQL over an extract's tables, with no thought for scale, and the tests compare the two. In such a
file, `{{other}}` stands for the result of `other.sql`.
"""

import inspect
import re
from collections.abc import Callable, Iterator
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimtide.lake import Lake

PACKAGES = ("streaming", "plans", "quality", "analytics", "models")
_LAKE_TABLES = {"bronze", "silver", "coverage"}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a session and an extract folder that the `queries` modules offer."""
    return {
        f.__name__: f
        for package in PACKAGES
        for f in _iter_public_functions(package, "queries")
    }


def get_named_reports() -> dict[str, Callable[..., DataFrame]]:
    """The DataFrame functions behind those named queries that need nothing but a lake's tables."""
    functions = (
        function
        for package in ("analytics", "models")
        for file in sorted(Path(__file__).with_name(package).glob("[a-z]*.py"))
        for function in _iter_public_functions(package, file.stem)
    )
    names = get_named_queries()
    return {
        f.__name__: f
        for f in functions
        if f.__name__ in names and _get_required_params(f) <= _LAKE_TABLES
    }


def run_report(name: str, lake: Lake) -> DataFrame:
    """A named report on the tables of a lake, with its default settings."""
    report = get_named_reports()[name]
    if "silver" in _get_required_params(report):
        lake.silver_by_claim.settled()
    return report(
        **{table: getattr(lake, table).read() for table in _get_required_params(report)}
    )


def load_sql_definitions(*more_folders: Path) -> dict[str, str]:
    """Self-contained SQL by name, for this package's files and those in `more_folders`."""
    folders = (Path(__file__).parent, *more_folders)
    texts = {
        path.stem: path.read_text()
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", texts[name]
        )

    return {name: expand(name) for name in texts}


def _iter_public_functions(package: str, module_name: str) -> Iterator[Callable]:
    module = import_module(f"{__package__}.{package}.{module_name}")
    for name, member in vars(module).items():
        defined_here = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if defined_here and not name.startswith("_"):
            yield member


def _get_required_params(function: Callable) -> set[str]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
