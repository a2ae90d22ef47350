"""Session summary, purchase funnel and engagement segments.

The session summary keeps the export's own grain: one row per client,
session id, date, source, medium and device, so a session that crosses
midnight or changes device gives several rows. Funnel and segment reports
read that summary; their distinct counts are over session ids alone, which
merges clients that share an id. Flags are independent of event order, so a
later step can exceed an earlier one and rates are never clamped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.operators.common import FUNNEL_EVENTS, flag, named, rounded_ratio, try_ratio, with_session_id
from clickfold.sources.events import between_days

SUMMARY_FLAGS = (
    ("viewed_item", "view_item"),
    ("added_to_cart", "add_to_cart"),
    ("began_checkout", "begin_checkout"),
    ("purchased", "purchase"),
    ("generated_lead", "generate_lead"),
)
STEP_ORDER = {name: i for i, name in enumerate(FUNNEL_EVENTS, start=1)}


def session_summary(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per (client, session id, date, source, medium, device) with 0/1 event flags.

    Rows without a session id are dropped; the id is returned as decimal text.
    ``ecommerce_purchase`` sets no flag.
    """
    base = with_session_id(between_days(events, start, end), "sid").filter(F.col("sid").isNotNull())
    keys = [
        F.col("user_pseudo_id"),
        F.col("sid").cast("string").alias("session_id"),
        F.col("event_date"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("device.category").alias("device_category"),
    ]
    flags = [flag(named(event)).cast("bigint").alias(col) for col, event in SUMMARY_FLAGS]
    return base.groupBy(*keys).agg(*flags)


def _unpivot(rows: Sequence[Column]) -> Column:
    """Turn one wide row into several step rows in one pass (no union rescans)."""
    return F.inline(F.array(*rows))


def _step(name: str, at: Column, completed: Column) -> Column:
    return F.struct(F.lit(name).alias("step"), at.alias("sessions_at_step"), completed.alias("sessions_completed_step"))


def funnel_diagnostics(summary: DataFrame, breakdown: str = "device_category") -> DataFrame:
    """Four funnel steps per device with step conversion and drop-off.

    Steps as (at, completed): view_item (distinct session ids, views),
    add_to_cart (views, carts), begin_checkout (carts, checkouts),
    purchase (checkouts, purchases). Rates are null when ``at`` is 0.
    """
    counts = summary.groupBy(breakdown).agg(
        F.count_distinct("session_id").alias("S"),
        F.sum("viewed_item").cast("bigint").alias("V"),
        F.sum("added_to_cart").cast("bigint").alias("C"),
        F.sum("began_checkout").cast("bigint").alias("K"),
        F.sum("purchased").cast("bigint").alias("P"),
    )
    steps = counts.select(
        breakdown,
        _unpivot(
            [
                _step("view_item", F.col("S"), F.col("V")),
                _step("add_to_cart", F.col("V"), F.col("C")),
                _step("begin_checkout", F.col("C"), F.col("K")),
                _step("purchase", F.col("K"), F.col("P")),
            ]
        ),
    )
    rate = try_ratio(F.col("sessions_completed_step"), F.col("sessions_at_step"))
    return steps.select(
        breakdown,
        "step",
        "sessions_at_step",
        "sessions_completed_step",
        rate.alias("step_conversion_rate"),
        (F.lit(1.0) - rate).alias("step_dropoff_rate"),
    )


def step_position(step: Column) -> Column:
    """Funnel position of a step label (``CASE step WHEN ... END``), null when unknown."""
    out = None
    for name, pos in STEP_ORDER.items():
        out = F.when(step == F.lit(name), F.lit(pos)) if out is None else out.when(step == F.lit(name), F.lit(pos))
    return out


def funnel_dropoff_report(funnel: DataFrame) -> DataFrame:
    """Funnel rows without the conversion rate, in device then funnel order."""
    return funnel.select(
        "device_category", "step", "sessions_at_step", "sessions_completed_step", "step_dropoff_rate"
    ).orderBy(F.col("device_category").asc_nulls_first(), step_position(F.col("step")))


def funnel_percent_report(funnel: DataFrame) -> DataFrame:
    """Funnel rates as percentages rounded half away from zero to 2 places, in funnel order."""
    reached, completed = F.col("sessions_at_step"), F.col("sessions_completed_step")
    return funnel.select(
        "device_category",
        "step",
        "sessions_at_step",
        "sessions_completed_step",
        rounded_ratio(completed, reached, 100).alias("conversion_rate_percent"),
        rounded_ratio(reached - completed, reached, 100).alias("dropoff_rate_percent"),
    ).orderBy(F.col("device_category").asc_nulls_first(), step_position(F.col("step")))


def funnel_waterfall(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per device, a four-step waterfall over (session id, device) groups.

    Steps as (at, completed): 1_View_Item (V, V), 2_Add_to_Cart (V, C),
    3_Begin_Checkout (C, K), 4_Purchase (K, P); steps nobody reached are
    dropped. ``cumulative_conversion_rate`` divides by the device's views,
    which the wide row already carries, so no window is needed.
    """
    base = with_session_id(between_days(events, start, end), "sid").filter(F.col("sid").isNotNull())
    device = F.col("device.category").alias("device_category")
    per_session = base.groupBy("sid", device).agg(
        *[flag(named(e)).alias(c) for c, e in zip("VCKP", FUNNEL_EVENTS)]
    )
    counts = per_session.groupBy("device_category").agg(*[F.sum(c).cast("bigint").alias(c) for c in "VCKP"])
    steps = counts.select(
        "device_category",
        F.col("V").alias("views"),
        _unpivot(
            [
                _step("1_View_Item", F.col("V"), F.col("V")),
                _step("2_Add_to_Cart", F.col("V"), F.col("C")),
                _step("3_Begin_Checkout", F.col("C"), F.col("K")),
                _step("4_Purchase", F.col("K"), F.col("P")),
            ]
        ),
    ).filter(F.col("sessions_at_step") > 0)
    rate = try_ratio(F.col("sessions_completed_step"), F.col("sessions_at_step"))
    return steps.select(
        "device_category",
        "step",
        "sessions_at_step",
        "sessions_completed_step",
        rate.alias("step_conversion_rate"),
        (F.lit(1.0) - rate).alias("step_dropoff_rate"),
        try_ratio(F.col("sessions_completed_step"), F.col("views")).alias("cumulative_conversion_rate"),
    ).orderBy(F.col("device_category").asc_nulls_first(), F.col("step"))


def segment_label(purchased: Column, engaged: Column, otherwise: str | None) -> Column:
    label = F.when(purchased == 1, F.lit("Purchased")).when(engaged, F.lit("Engaged_No_Purchase"))
    return label.otherwise(F.lit(otherwise)) if otherwise is not None else label


def engagement_segments(summary: DataFrame) -> DataFrame:
    """Distinct session ids and leads per device, source, medium and engagement segment.

    A row is ``Purchased`` if it purchased, else ``Engaged_No_Purchase`` if it
    viewed, carted or began checkout, else ``Low_Engagement`` (a lead alone is
    low engagement). One session split over several summary rows can appear
    in several segments.
    """
    engaged = (F.col("viewed_item") == 1) | (F.col("added_to_cart") == 1) | (F.col("began_checkout") == 1)
    label = segment_label(F.col("purchased"), engaged, "Low_Engagement").alias("engagement_segment")
    return summary.groupBy("device_category", "source", "medium", label).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.sum("generated_lead").cast("bigint").alias("leads_generated"),
    )


def engagement_totals(segments: DataFrame) -> DataFrame:
    """Sum of per-group distinct session counts per segment (not a distinct count)."""
    return segments.groupBy("engagement_segment").agg(F.sum("sessions").cast("bigint").alias("total_sessions"))


def segment_event_reach(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """For purchasing and engaged sessions, distinct session ids per segment and event name.

    Labels come from (client, session id) groups; events are joined on the
    session id alone, so clients that share an id share events. Both join
    sides are reduced to distinct (id, label) and (id, event) pairs first,
    which keeps the join to at most two labels per id.
    """
    base = with_session_id(between_days(events, start, end), "sid").filter(F.col("sid").isNotNull())
    base = base.select("user_pseudo_id", F.col("sid").cast("string").alias("session_id"), "event_name")
    labels = (
        base.groupBy("user_pseudo_id", "session_id")
        .agg(
            flag(named("purchase")).alias("p"),
            flag(named("view_item", "add_to_cart", "begin_checkout")).alias("e"),
        )
        .select("session_id", segment_label(F.col("p"), F.col("e") == 1, None).alias("segment"))
        .filter(F.col("segment").isNotNull())
        .distinct()
    )
    pairs = base.select("session_id", "event_name").distinct()
    return (
        pairs.join(labels, "session_id")
        .groupBy("segment", "event_name")
        .agg(F.count_distinct("session_id").alias("sessions_with_event"))
        .orderBy(F.col("segment").asc_nulls_first(), F.col("sessions_with_event").desc())
    )
