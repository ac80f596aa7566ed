"""Discover the library's queries: public functions that require only ``spark`` and ``source``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path

import footfall
from footfall import jobs, models, plans, streaming


def _discover_queries(*packages) -> Iterator[Callable]:
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required_params = [p.name for p in parameters if p.default is p.empty]
                is_candidate = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if is_candidate and required_params == ["spark", "source"]:
                    yield function


SQL_DEFINITION_NAMES = {
    path.stem for path in Path(footfall.__file__).parent.glob("*/sql/*.sql")
}
QUERIES = {
    query.__name__: query for query in _discover_queries(plans, jobs, streaming, models)
}
