"""Runnable reports: each takes a Spark session and the folder holding the export's tables.

These bind the operators to the export's tables and to the parameters the
shop's dashboards use: the dashboard date range, the reporting day, the
``as_of`` instant of usage reports and the look-back of journey reports.
Callers wanting other parameters use the operators directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickfold.operators import attribution, audience, audits, baskets, cube, funnel, graphs, journeys, models, products, revenue, search, sessions, usage
from clickfold.plans import clean_events, ingest, session_updates, tables, views
from clickfold.sources.events import between_days
from clickfold.streaming import intraday

DASHBOARD_START = "20260901"
DASHBOARD_END = "20261129"
REPORT_DAY = "20261015"
JOURNEY_AS_OF = dt.date(2026, 11, 20)
LOADED_UNTIL = "20261122"
USAGE_AS_OF = dt.datetime(2026, 11, 30, 12, 0, tzinfo=dt.timezone.utc)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_summary(tables.events(spark, root), DASHBOARD_START, DASHBOARD_END)


def event_preview(spark: SparkSession, root: str) -> DataFrame:
    return audience.event_preview(tables.events(spark, root))


def query_usage_log(spark: SparkSession, root: str) -> DataFrame:
    return usage.query_usage_log(tables.jobs(spark, root), USAGE_AS_OF)


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_traffic(tables.events(spark, root), REPORT_DAY)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary, also registered as ``vw_sessions_summary``."""
    summary = _summary(spark, root)
    summary.createOrReplaceTempView(views.SUMMARY_VIEW)
    return summary


def funnel_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """The funnel, also registered as ``vw_funnel_diagnostics``."""
    out = funnel.funnel_diagnostics(_summary(spark, root))
    out.createOrReplaceTempView(views.FUNNEL_VIEW)
    return out


def funnel_dropoff_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_dropoff_report(funnel.funnel_diagnostics(_summary(spark, root)))


def funnel_percent_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_percent_report(funnel.funnel_diagnostics(_summary(spark, root)))


def engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    """The segments, also registered as ``vw_engagement_segments``."""
    out = funnel.engagement_segments(_summary(spark, root))
    out.createOrReplaceTempView(views.SEGMENTS_VIEW)
    return out


def engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    return funnel.engagement_totals(funnel.engagement_segments(_summary(spark, root)))


def segment_event_reach(spark: SparkSession, root: str) -> DataFrame:
    return funnel.segment_event_reach(tables.events(spark, root), DASHBOARD_START, DASHBOARD_END)


def funnel_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_waterfall(tables.events(spark, root), DASHBOARD_START, DASHBOARD_END)


def dashboard_views_refresh(spark: SparkSession, root: str) -> DataFrame:
    return views.dashboard_views_refresh(tables.events(spark, root), DASHBOARD_START, DASHBOARD_END)


def top_viewed_items(spark: SparkSession, root: str) -> DataFrame:
    return products.top_viewed_items(tables.events(spark, root))


def top_carted_items(spark: SparkSession, root: str) -> DataFrame:
    return products.top_carted_items(tables.events(spark, root))


def abandoned_cart_items(spark: SparkSession, root: str) -> DataFrame:
    return products.abandoned_cart_items(tables.events(spark, root))


def abandoned_cart_with_views(spark: SparkSession, root: str) -> DataFrame:
    return products.abandoned_cart_with_views(tables.events(spark, root))


def item_rows(spark: SparkSession, root: str) -> DataFrame:
    return products.item_rows(tables.events(spark, root))


def item_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return products.item_name_variants(tables.events(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return products.approx_top_items(tables.events(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return revenue.average_order_value(tables.events(spark, root))


def visitor_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return revenue.visitor_conversion_rate(tables.events(spark, root))


def monthly_quota_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.monthly_quota_usage(tables.jobs(spark, root), USAGE_AS_OF)


def sales_by_source(spark: SparkSession, root: str) -> DataFrame:
    return revenue.sales_by_source(tables.events(spark, root))


def revenue_by_day_device(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_day_device(tables.events(spark, root))


def daily_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_kpi_trend(tables.events(spark, root))


def country_conversion(spark: SparkSession, root: str) -> DataFrame:
    return revenue.country_conversion(tables.events(spark, root))


def purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    return sessions.purchase_paths(tables.events(spark, root), JOURNEY_AS_OF)


def bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    return sessions.bounce_rate(tables.events(spark, root))


def average_session_duration(spark: SparkSession, root: str) -> DataFrame:
    return sessions.average_session_duration(tables.events(spark, root), JOURNEY_AS_OF)


def top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return search.top_search_terms(tables.events(spark, root))


def normalized_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return search.normalized_search_terms(tables.events(spark, root))


def visitors_by_region(spark: SparkSession, root: str) -> DataFrame:
    return audience.visitors_by_region(tables.events(spark, root))


def search_event_inspection(spark: SparkSession, root: str) -> DataFrame:
    return audience.search_event_inspection(tables.events(spark, root), REPORT_DAY)


def hourly_traffic_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return audience.hourly_traffic_heatmap(tables.events(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_retention_cohorts(tables.events(spark, root))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.rolling_active_users(tables.events(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.approx_daily_users(tables.events(spark, root))


def top_clients_by_events(spark: SparkSession, root: str) -> DataFrame:
    return sessions.top_clients_by_events(tables.events(spark, root))


def new_vs_returning_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.new_vs_returning_sessions(tables.events(spark, root))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_length_distribution(tables.events(spark, root))


def landing_page_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.landing_page_report(tables.events(spark, root))


def exit_page_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.exit_page_report(tables.events(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return sessions.time_to_purchase(tables.events(spark, root))


def search_to_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return sessions.search_to_purchase_rate(tables.events(spark, root))


def utm_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return sessions.utm_campaign_performance(tables.events(spark, root))


def funnel_by_source_medium(spark: SparkSession, root: str) -> DataFrame:
    return sessions.funnel_by_source_medium(tables.events(spark, root))


def cart_abandonment_by_device(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cart_abandonment_by_device(tables.events(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.user_summary(tables.events(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_session_duration_quantiles(tables.events(spark, root))


def event_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return journeys.event_transition_counts(tables.events(spark, root))


def job_usage_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    return usage.job_usage_by_user_day(tables.jobs(spark, root))


def top_costly_queries(spark: SparkSession, root: str) -> DataFrame:
    return usage.top_costly_queries(tables.jobs(spark, root), USAGE_AS_OF)


def query_fingerprint_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.query_fingerprint_usage(tables.jobs(spark, root))


def event_flatten(spark: SparkSession, root: str) -> DataFrame:
    return audits.event_flatten(tables.events(spark, root))


def param_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.param_rows(tables.events(spark, root))


def data_quality_by_shard(spark: SparkSession, root: str) -> DataFrame:
    return audits.data_quality_by_shard(tables.events(spark, root))


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_event_audit(tables.events(spark, root))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrival_audit(tables.events(spark, root))


def shared_session_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.shared_session_components(tables.events(spark, root))


def page_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.page_transition_rank(tables.events(spark, root))


def _table(spark: SparkSession, root: str, name: str) -> str:
    """A table location of this library, distinct per source folder."""
    import hashlib

    from clickfold.sources.storage import table_path

    return table_path(spark, f"{name}-{hashlib.sha1(root.encode()).hexdigest()[:16]}")


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the session table and write it, clustered by session key."""
    table = sessions.session_table(tables.events(spark, root))
    return ingest.write_keyed_table(table, _table(spark, root, "session_table"), ["user_pseudo_id", "session_id"])


def transaction_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build the transaction ledger and write it keyed by transaction id."""
    ledger = sessions.transaction_ledger(tables.events(spark, root))
    return ingest.write_keyed_table(ledger, _table(spark, root, "transaction_ledger"), ["transaction_id"])


def daily_shard_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.daily_shard_ingest(
        spark,
        f"{root.rstrip('/')}/web_events.parquet",
        _table(spark, root, "web_events"),
        _table(spark, root, "web_events_quarantine"),
    )


def intraday_daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return ingest.intraday_daily_reconcile(
        spark,
        f"{root.rstrip('/')}/web_events.parquet",
        f"{root.rstrip('/')}/web_events_intraday.parquet",
        _table(spark, root, "web_events_merged"),
    )


def job_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.job_log_ingest(spark, f"{root.rstrip('/')}/query_jobs.parquet", _table(spark, root, "query_jobs"))


def intraday_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return intraday.intraday_stream_ingest(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def realtime_active_users(spark: SparkSession, root: str) -> DataFrame:
    return intraday.realtime_active_users(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def streaming_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return intraday.streaming_funnel_counts(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def streaming_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return intraday.streaming_hourly_revenue(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    return intraday.gap_sessions(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def purchase_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    return models.purchase_propensity_model(tables.events(spark, root))


def session_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.session_behaviour_clusters(tables.events(spark, root))


def item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return models.item_recommendations(tables.events(spark, root))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_revenue_forecast(tables.events(spark, root))


def client_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return models.client_churn_model(tables.events(spark, root))


def markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    return models.markov_channel_attribution(tables.events(spark, root))


def sampled_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return models.sampled_session_funnel(tables.events(spark, root))


def churn_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_holdout_accuracy(tables.events(spark, root))


def co_purchased_items(spark: SparkSession, root: str) -> DataFrame:
    return baskets.co_purchased_items(tables.events(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_sales(tables.events(spark, root))


def open_cart_items(spark: SparkSession, root: str) -> DataFrame:
    return baskets.open_cart_items(tables.events(spark, root))


def tracking_break_alerts(spark: SparkSession, root: str) -> DataFrame:
    return audits.tracking_break_alerts(tables.events(spark, root))


def channel_path_lengths(spark: SparkSession, root: str) -> DataFrame:
    return journeys.channel_path_lengths(tables.events(spark, root))


def session_table_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load the shards up to ``LOADED_UNTIL``, then bring the session table up to date with all later ones."""
    events, table = tables.events(spark, root), _table(spark, root, "session_updates")
    session_updates.load_sessions(between_days(events, None, LOADED_UNTIL), table)
    return session_updates.load_sessions(events.filter(events.table_suffix > LOADED_UNTIL), table)


def clean_event_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_events.write_clean_events(tables.events(spark, root), _table(spark, root, "clean_events"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Build the cube and write it, clustered by filter values."""
    return ingest.write_keyed_table(cube.dashboard_cube(tables.events(spark, root)), _table(spark, root, "dashboard_cube"), ["filters", *cube.FILTERS])


def live_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    return intraday.live_cart_reminders(spark, f"{root.rstrip('/')}/web_events_intraday.parquet")


def multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution.multi_touch_attribution(tables.events(spark, root))


def order_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_report_reconciliation(tables.events(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return attribution.customer_rfm_scores(tables.events(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return search.search_outcomes(tables.events(spark, root))
