"""Discover the library's queries so they can be run by name without writing Python."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from toolscape import models, plans, streaming
from toolscape.sources.parquet import Published, publish
from toolscape.sources.scratch import scratch_scope

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions whose only required parameters are ``spark`` and ``data_dir``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, models, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public queries defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, _is_query)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> Published:
    """Run a query and publish its result as ``<name>.parquet``. Any other tables it writes go under ``<name>/``."""
    query = discover_queries()[name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": f"{output_dir}/{name}"} if writes_tables else {}
    with scratch_scope(spark):
        return publish(
            query(spark, data_dir, **options), f"{output_dir}/{name}.parquet"
        )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
