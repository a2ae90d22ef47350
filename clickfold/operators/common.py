"""Building blocks shared by the reports: session keys, flags, money sums, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.params import session_id
from clickfold.sources.events import EVENT_COLUMNS

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
PURCHASE_EVENTS = ("purchase", "ecommerce_purchase")
SESSION_KEY = ("user_pseudo_id", "session_id")

# Sums of money run in exact decimal so results do not depend on the order in
# which partitions are combined; values carry at most a few decimals.
MONEY = "decimal(38,6)"


def with_session_id(events: DataFrame, name: str = "session_id") -> DataFrame:
    return events.withColumn(name, session_id())


def identified_sessions(events: DataFrame) -> DataFrame:
    """Rows that belong to a session: non-null client and non-null session id."""
    return with_session_id(events).filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())


def row_digest() -> Column:
    """SHA-256 of an event row's columns: equal rows have equal digests.

    Comparing rows by digest shuffles 32 bytes a row instead of its nested parameters and URLs. The row's
    text alone does not tell a null from the word "null" or where a value ends; its hash, added to it, does.
    """
    row = F.struct(*EVENT_COLUMNS)
    return F.unhex(F.sha2(F.concat_ws("|", F.xxhash64(row).cast("string"), row.cast("string")), 256))


def flag(condition: Column) -> Column:
    """1 if any row of the group satisfies ``condition``, else 0 (``MAX(CASE ...)``)."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def named(*names: str) -> Column:
    return F.col("event_name").isin(*names) if len(names) > 1 else F.col("event_name") == F.lit(names[0])


def money_sum(value: Column) -> Column:
    """Order-independent sum of a money column, returned as double (null if all null)."""
    return F.sum(value.cast(MONEY)).cast("double")


def earliest(ts: Column, value: Column, prefer_non_null: bool = True) -> Column:
    """Value on the earliest row by ``ts``; ties go to the smallest non-null value.

    A struct minimum is one partial aggregate (no window, no sort), so it is
    skew-safe: a huge group is combined map-side like a plain ``min``.
    """
    if prefer_non_null:
        return F.min(F.struct(ts.alias("t"), value.isNull().alias("n"), value.alias("v")))["v"]
    return F.min(F.struct(ts.alias("t"), value.alias("v")))["v"]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller key, nulls first.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own top ``k`` and the driver merges ``k`` rows per task.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def transaction_revenue(events: DataFrame) -> DataFrame:
    """One row per transaction id: its largest non-null revenue among purchase rows."""
    return (
        events.filter(named(*PURCHASE_EVENTS) & F.col("ecommerce.transaction_id").isNotNull())
        .groupBy(F.col("ecommerce.transaction_id").alias("transaction_id"))
        .agg(F.max("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"))
    )


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` of whole numbers, rounded once, half away from zero, to 2 decimals.

    Hundredths are counted in whole numbers, so no inexact quotient is ever rounded. Null when the denominator is 0 or null.
    """
    whole = "decimal(38,0)"
    twice = (F.when(denominator != 0, denominator) * 2).cast(whole)
    above = (F.abs(numerator).cast(whole) * (200 * factor) + denominator.cast(whole)).cast(whole)
    hundredths = (above - above % twice) / twice
    return F.signum(numerator.cast("double")) * hundredths.cast("double") / F.lit(100.0)


def try_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating ratio, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
