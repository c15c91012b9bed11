"""Registry of built-in queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from launchlens.plans import (
    baselines,
    catalog,
    curation,
    feasibility,
    launch_features,
    modelling,
    review_profile,
    sentiment,
    variants,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    curation,
    review_profile,
    catalog,
    feasibility,
    sentiment,
    launch_features,
    variants,
    baselines,
    modelling,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def listing() -> str:
    """Format one line per query with its name and the first line of its docstring."""
    queries = all_queries()
    width = max(map(len, queries))
    return "\n".join(
        f"{name:{width}}  {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
