"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Project the named columns so that downstream filters reuse their values.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Generator output is not inlined, so the columns are wrapped in a single-row generator.
    Use at most one per ``select``.
    """
    return inline_outer(array(struct(*columns)))
