"""Run queries concurrently on several datasets and compare each result with its SQL definition."""

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from types import ModuleType

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, sample_dir, write_tables
from toolscape.definitions import get_sql_path

# Maps each setting to a session fixture name and a factory for its table rows; None selects the sample tables.
SETTINGS = {
    "sample": ("spark", None),
    "odd": ("spark", odd_tables.everything),
    "odd-distributed": ("distributed", odd_tables.everything),
    "nothing-known": ("spark", odd_tables.nothing_known),
    "extremes": ("spark", odd_tables.extremes),
    "empty": ("spark", dict),
}


def queries_with_sql(modules: Iterable[ModuleType]) -> list[Callable]:
    """Return the functions defined in ``modules`` that have a SQL definition."""
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and get_sql_path(function).exists()
    ]


def run_selected_comparisons(
    request: pytest.FixtureRequest,
) -> dict[tuple[Callable, str], Future]:
    """Run the module's selected ``(query, setting)`` test cases concurrently, since small jobs are mostly idle."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    cases = [
        (test.callspec.params["query"], test.callspec.params["setting"])
        for test in tests
    ]
    tmp_path_factory = request.getfixturevalue("tmp_path_factory")
    sessions = {
        name: request.getfixturevalue(fixture_name)
        for name, (fixture_name, _) in SETTINGS.items()
    }
    data_dirs = {
        name: (
            write_tables(tmp_path_factory.mktemp(name), **make_rows())
            if make_rows
            else sample_dir("sf0.001")
        )
        for name, (_, make_rows) in SETTINGS.items()
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            (query, name): pool.submit(
                assert_matches_sql, sessions[name], query, data_dirs[name]
            )
            for query, name in cases
        }
