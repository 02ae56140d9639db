"""Exact monetary sums that do not depend on row order.

A plain sum of doubles varies with partitioning, and a decimal sum is several times slower and can
overflow. Each amount is therefore split into whole cents and a remainder in subcents (1e-7 cents).
For up to nine decimal places both parts are integers, which doubles add exactly up to 2^53. Any
further decimals are retained as fractional subcents, so no digits are dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, when

SUBCENTS_PER_CENT = 1e7


def round_to_hundredths(value: Column) -> Column:
    """Scale by 100, round half to even and scale back, matching NumPy and pandas.

    ``round`` and ``bround`` use a double's decimal representation and differ on values like 1.015.
    """
    return rint(value * 100) / 100


def split_money(amount: Column) -> tuple[Column, Column]:
    """Split an amount into cents and subcents."""
    scaled = amount * 100
    cents = rint(scaled)
    subcents = (scaled - cents) * SUBCENTS_PER_CENT
    rounded_amount = (cents * SUBCENTS_PER_CENT + rint(subcents)) / (
        100 * SUBCENTS_PER_CENT
    )
    exact_subcents = when(cents / 100 == amount, 0.0).when(
        rounded_amount == amount, rint(subcents)
    )
    return cents, exact_subcents.otherwise(nanvl(subcents, lit(0.0)))


def join_money(cents: Column, subcents: Column) -> Column:
    """Combine cents and subcents into an amount."""
    return (cents + subcents / SUBCENTS_PER_CENT) / 100


def exact_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an unrounded sum, or 0 if there are none."""
    cents, subcents = split_money(col(amount) if isinstance(amount, str) else amount)
    return coalesce(join_money(F.sum(cents), F.sum(subcents)), lit(0.0))
