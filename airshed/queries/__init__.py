"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of raw tables.

Each query composes library transformations and returns a DataFrame. Queries that wrap a job run it
in a new lake under the session's shared folder and return its output. Queries expressible in SQL
have an independent DuckDB implementation in ``sql/<name>.sql``; tests check that the results match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    cleaning,
    jobs,
    live,
    model,
    network,
    riding,
    sensors,
    stations,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"

# The export computes the same sections as Gold, but from the lightly processed inputs.
_SUBQUERY_OVERRIDES = {
    "dashboard_export": {
        "sensor_clean": "sensor_light_load",
        "station_clean": "station_light_load",
    }
}


def catalogue() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    return {
        name: function
        for module in (cleaning, sensors, stations, network, riding, model, jobs, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def render_sql(name: str) -> str:
    """Render SQL that reads only the raw tables, expanding each ``$placeholder`` to a subquery."""
    overrides = _SUBQUERY_OVERRIDES.get(name, {})

    def expand(query_name: str) -> str:
        template = Template(
            (_SQL_FOLDER / f"{overrides.get(query_name, query_name)}.sql").read_text(
                "utf-8"
            )
        )
        return template.substitute(
            {ref: f"({expand(ref)})" for ref in template.get_identifiers()}
        )

    return expand(name)
