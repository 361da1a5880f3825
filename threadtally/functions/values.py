"""Helpers for reusing subexpressions and building nested literals."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array or map literal. Unlike ``lit``, this sends it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)
