"""Graph reports: clients linked by shared session ids, and PageRank over page moves.

Both are iterative DataFrame jobs. Each iteration is a join and an
aggregation keyed by node; the driver only receives one number per check
(how many labels changed, or the largest rank change). Lineage is cut with
reliable checkpoints in the shared checkpoint folder, so a lost executor
recomputes at most a few iterations.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.common import identified_sessions
from clickfold.operators.components import connected_components
from clickfold.operators.journeys import HOUR_MICROS, page_moves
from clickfold.functions.params import param
from clickfold.sources.storage import cut_lineage


def shared_session_components(events: DataFrame) -> DataFrame:
    """Connected components of clients linked by a common session id.

    Every client of a session id is linked to the smallest one, so an id
    that thousands of clients share adds no more edges than clients. A
    component is named after its smallest client id.
    """
    pairs = cut_lineage(identified_sessions(events).select(F.col("user_pseudo_id").alias("u"), F.col("session_id").alias("s")).distinct())
    users = events.filter(F.col("user_pseudo_id").isNotNull()).select(F.col("user_pseudo_id").alias("u")).distinct()
    links = pairs.join(pairs.groupBy("s").agg(F.min("u").alias("first")), "s")
    components = connected_components(links, "u", "first").toDF("u", "component")
    labels = cut_lineage(users.join(components, "u", "left").select("u", F.coalesce("component", "u").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    ids = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("session_ids"))
    return (
        labels.join(sizes, "label")
        .join(ids, "u", "left")
        .select(
            F.col("u").alias("user_pseudo_id"),
            F.col("label").alias("component"),
            "component_size",
            F.coalesce(F.col("session_ids"), F.lit(0)).cast("bigint").alias("session_ids"),
        )
    )


def page_transition_rank(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    checkpoint_every: int = 10,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """PageRank of page locations over weighted page-to-page moves within sessions.

    Out-weight is split in proportion to edge weights; pages without
    out-edges spread their rank evenly over all pages. Ranks start uniform
    and are iterated until no rank moves by more than ``tolerance``.

    Pages are numbered once, and only numbers travel in the iteration.
    Every page also gets a zero-weight edge to itself, so one join of the
    edge list with the current ranks and one aggregation by target yield
    every page's new rank; each step reads the previous ranks exactly once.
    The driver receives two numbers per step: the largest change and the
    rank held by pages without out-edges.
    """
    pages = events.select(param("page_location").alias("page")).filter(F.col("page").isNotNull()).distinct()
    names = cut_lineage(pages.select("page", F.monotonically_increasing_id().alias("node")))
    edges = cut_lineage(
        page_moves(events, bucket_micros)
        .join(names.select(F.col("page").alias("src"), F.col("node").alias("a")), "src")
        .join(names.select(F.col("page").alias("dst"), F.col("node").alias("b")), "dst")
        .select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
    )
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    nodes = cut_lineage(
        names.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").select(
            "node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")
        )
    )
    n = nodes.count()
    if n == 0:
        return names.select(
            F.col("page").alias("page_location"), F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_weight")
        )
    moves = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("frac"))
    loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("frac"))
    flows = cut_lineage(
        moves.unionByName(loops)
        .join(nodes.select(F.col("node").alias("dst"), F.col("has_out").alias("dst_has_out")), "dst")
        .repartition("src")
    )
    base = (1.0 - damping) / n
    ranks = cut_lineage(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()[0]
    previous = None
    for step in itertools.count(1):
        flow_in = flows.join(ranks.select(F.col("node").alias("src"), F.col("rank").alias("r")), "src")
        new_rank = F.lit(base) + F.lit(damping) * (F.sum(F.col("r") * F.col("frac")) + F.lit(dangling / n))
        stepped = flow_in.groupBy(F.col("dst").alias("node")).agg(
            F.max("dst_has_out").alias("has_out"), new_rank.alias("rank"), F.max(F.when(F.col("src") == F.col("dst"), F.col("r"))).alias("old")
        )
        stepped = stepped.select("node", "has_out", "rank", F.abs(F.col("rank") - F.col("old")).alias("delta"))
        stepped = cut_lineage(stepped) if step % checkpoint_every == 0 else stepped.persist()
        worst, dangling = stepped.agg(
            F.max("delta"), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
        ).first()
        if previous is not None:
            previous.unpersist()
        previous, ranks = stepped, stepped.select("node", "has_out", "rank")
        if worst <= tolerance:
            break
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return ranks.join(names, "node").join(in_w, "node", "left").select(
        F.col("page").alias("page_location"),
        "rank",
        F.coalesce(F.col("in_weight"), F.lit(0)).cast("bigint").alias("in_weight"),
    )
