"""clickfold: clickstream analytics on Spark.

Turns a nested, day-sharded web-shop event log (and the warehouse's job log)
into session summaries, purchase funnels, engagement segments, product and
cart-abandonment rankings, revenue and conversion figures, journeys, search and
audience reports, feed-quality audits, ingest jobs and live intraday views.

Every report is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans shuffles; nothing is collected to the driver.
"""

from clickfold.sources.events import (
    EVENT_SCHEMA,
    between_days,
    on_day,
    read_events,
    read_intraday,
    read_shard_folders,
    trailing_days,
)
from clickfold.sources.jobs import JOB_SCHEMA, read_jobs

__all__ = [
    "EVENT_SCHEMA",
    "JOB_SCHEMA",
    "between_days",
    "on_day",
    "read_events",
    "read_intraday",
    "read_jobs",
    "read_shard_folders",
    "trailing_days",
]
