"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans import (
    classifiers,
    corpus,
    flights,
    prices,
    social,
    streams,
    taxi,
    wiki,
    wines,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (taxi, flights, social, wiki, corpus, classifiers, wines, prices, streams)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
