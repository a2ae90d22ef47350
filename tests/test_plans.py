"""Physical plans: filters reach the scan, anti-joins stay anti-joins, no Python in the core reports."""

from __future__ import annotations

from clickfold.operators import components, funnel, products, sessions
from clickfold.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_range_is_pushed_to_the_scan(spark, data_dir):
    events = tables.events(spark, str(data_dir / "sf0.001"))
    text = plan(funnel.session_summary(events, "20261001", "20261031"))
    assert "PushedFilters" in text and "table_suffix" in text.split("PushedFilters")[1][:400]


def test_abandonment_uses_an_anti_join(spark, data_dir):
    events = tables.events(spark, str(data_dir / "sf0.001"))
    assert "LeftAnti" in plan(products.abandoned_cart_items(events))


def test_a_popular_node_is_split_over_tasks(spark, tmp_path):
    """A node with nearly all edges: adaptive execution splits its rows when its neighbours are looked up."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        edges = spark.range(1, 200_000, numPartitions=8).selectExpr("if(id % 50 = 0, id, 0) as u", "xxhash64(id) as v")
        linked = components._linked_to_smallest(edges, [])
        linked.collect()
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def aggregates(df) -> str:
    """The lines of the optimised plan that combine rows."""
    text = df._jdf.queryExecution().optimizedPlan().toString()
    return "\n".join(line for line in text.split("\n") if "Aggregate [" in line)


def test_session_facts_combine_rows_without_sorting_them(spark, data_dir):
    text = plan(sessions.new_vs_returning_sessions(tables.events(spark, str(data_dir / "sf0.001"))))
    rows = text.split("Exchange")[-1]
    assert "HashAggregate" in rows and "SortAggregate" not in rows


def test_exit_pages_are_found_without_moving_parameters(spark, data_dir):
    assert "event_params" not in aggregates(sessions.exit_page_report(tables.events(spark, str(data_dir / "sf0.001"))))


def test_landing_pages_are_found_without_moving_parameters(spark, data_dir):
    assert "event_params" not in aggregates(sessions.landing_page_report(tables.events(spark, str(data_dir / "sf0.001"))))


def test_campaigns_are_found_without_moving_parameters(spark, data_dir):
    assert "event_params" not in aggregates(sessions.utm_campaign_performance(tables.events(spark, str(data_dir / "sf0.001"))))


def unsorted_scan(df) -> bool:
    """Whether what was read is dealt out before any task sorts or combines it."""
    scan = next(part for part in plan(df).split("Exchange") if "event_timestamp" in part and "page_location" in part)
    return "Sort" not in scan and "Aggregate" not in scan


def test_landing_pages_are_dealt_out_before_they_are_sorted(spark, data_dir):
    assert unsorted_scan(sessions.landing_page_report(tables.events(spark, str(data_dir / "sf0.001"))))


def test_campaigns_are_dealt_out_before_they_are_sorted(spark, data_dir):
    assert unsorted_scan(sessions.utm_campaign_performance(tables.events(spark, str(data_dir / "sf0.001"))))


def test_large_partitions_are_cut_before_campaigns_are_found(spark, data_dir):
    """However few partitions rows are dealt to, no task sorts more than the advised size."""
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        events = tables.events(spark, str(data_dir / "sf0.001")).repartition(8)
        found = sessions.utm_campaign_performance(events)
        found.collect()
        assert "AQEShuffleRead skewed" in plan(found)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
