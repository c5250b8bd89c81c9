"""Registry of the predefined plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import files, forecasts, history, market, models, steps, streams

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (files, market, history, forecasts, models, steps, streams)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
