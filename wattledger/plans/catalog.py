"""Registry of plan functions by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    accounts,
    billing,
    consumption,
    intake,
    metering,
    models,
    pricing,
    quality,
    streams,
    sync,
)

_PLAN_MODULES = (
    billing,
    pricing,
    consumption,
    accounts,
    metering,
    intake,
    quality,
    sync,
    streams,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
