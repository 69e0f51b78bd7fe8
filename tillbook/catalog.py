"""Registry of built-in queries and jobs. Each package defines its own in a `queries` module."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook.analytics import queries as analytics
from tillbook.learning import queries as learning
from tillbook.model import queries as model
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.streaming import queries as streaming

Query = Callable[..., DataFrame]

# Option parsers, keyed by the type of the option's default value.
_OPTION_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text],
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(int, text.split(","))),
}


class OptionError(ValueError):
    """Raised when a query option is unknown or its value is invalid."""


def get_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a SparkSession and a directory of input Parquet tables."""
    return {
        name: function
        for module in (model, quality, analytics, plans, streaming, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_jobs() -> dict[str, Query]:
    """Return the queries from `get_queries` that write tables to an `output` directory."""
    return {
        name: query
        for name, query in get_queries().items()
        if "output" in inspect.signature(query).parameters
    }


def options(query: Query) -> dict[str, object]:
    """Return a query's configurable options, such as its report date, with their defaults."""
    parameters = inspect.signature(query).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if type(parameter.default) in _OPTION_PARSERS
    }


def parse_options(query: Query, settings: Sequence[str]) -> dict[str, object]:
    """Parse strings such as 'as_of=2025-06-30' into keyword arguments for the query."""
    defaults, kwargs = options(query), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        try:
            kwargs[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
        except (KeyError, ValueError) as error:
            raise OptionError(
                f"cannot set {setting}; the options are: {', '.join(defaults) or 'none'}"
            ) from error
    return kwargs
