"""All ready-to-run queries by name. Each takes a session and a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import queries as analytics
from farelake.models import queries as models
from farelake.plans import queries as plans
from farelake.sources import queries as sources
from farelake.streaming import queries as streaming
from farelake.tables import queries as tables
from farelake.trips import queries as trips

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module in (sources, trips, tables, plans, streaming, analytics, models)
    for name in module.__all__
}
