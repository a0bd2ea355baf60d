"""Every query that takes a session and a data folder, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.fleet import queries as fleet
from tripmart.learning import queries as learning
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, reports, fleet, learning, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
