"""Near-duplicate embeddings, found with a navigable small-world graph per shard.

Equal vectors are merged first. Every other vector then queries its own shard
and half of the others, so that each two shards meet once: a task builds the graph of its shard, widens the search beam until an audit
against exact comparison finds nearly all true pairs, and streams the
queries through it. Pairs are verified in double precision. A task reports
counts per vector and, of the pairs, only as many as are needed to connect
what they connect, so a group of thousands of near copies stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.small_world import SmallWorld
from clickfold.operators.components import connected_components
from clickfold.sources.storage import save_scratch

#: At least so many shards, for parallel work, and more of them once a shard would exceed SHARD_ROWS.
SHARDS = 8
SHARD_ROWS = 200_000
FOUND = "vec_id bigint, links bigint, joined array<bigint>"


def _matrix(column: pa.Array) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64, copy=True)
    # First by the largest component, whose square could be too large or too small for a double.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _spanning(edges: zip) -> dict[int, list[int]]:
    """Of the edges, those that connect something new; a forest with the same components."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept: dict[int, list[int]] = {}
    for a, b in edges:
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            kept.setdefault(a, []).append(b)
    return kept


class _Shard:
    def __init__(self, batches: list[pa.RecordBatch], threshold: float, recall: float):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.vectors = _matrix(table["embedding"].combine_chunks())
        self.graph = SmallWorld(self.vectors)
        self.threshold = threshold
        self.width = self.graph.audited_width(threshold, recall)

    def links(self, batch: pa.RecordBatch, guests: bool) -> pa.RecordBatch:
        """Links of the batch's vectors to those held; also counted for the held ones if the batch is from another shard."""
        ids, queries = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
        row, at = self.graph.within(queries.astype(np.float32), self.threshold - 1e-5, self.width)
        # Single precision has only found the pairs; this decides them.
        exact = np.einsum("nd,nd->n", queries[row], self.vectors[at]) >= self.threshold
        right = exact & (ids[row] != self.ids[at])
        row, at = row[right], at[right]
        counts = np.bincount(row, self.copies[at], len(ids)).astype(np.int64)
        kept = _spanning(zip(ids[row].tolist(), self.ids[at].tolist()))
        hit = np.flatnonzero(counts)
        joined = [kept.get(i, []) for i in ids[hit].tolist()]
        ids, counts = ids[hit], counts[hit]
        if guests:
            met, place = np.unique(at, return_inverse=True)
            ids = np.concatenate([ids, self.ids[met]])
            counts = np.concatenate([counts, np.bincount(place, batch.column("copies").to_numpy()[row], len(met)).astype(np.int64)])
            joined += [[]] * len(met)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(joined, pa.list_(pa.int64()))], names=["vec_id", "links", "joined"])


def _search(batches, threshold: float, recall: float):
    """Rows come sorted by shard: the vectors that it holds, the same as queries, and queries from other shards."""
    held: list[pa.RecordBatch] = []
    shard, current = None, None
    for batch in batches:
        keys = batch.column("shard").to_numpy() * 3 + batch.column("asks").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0, [True]]))
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part, (number, asks) = batch.slice(start, stop - start), divmod(int(keys[start]), 3)
            if number != current:
                current, held, shard = number, [], None
            if not asks:
                held.append(part)
            elif held:
                shard = shard or _Shard(held, threshold, recall)
                for first in range(0, part.num_rows, 5000):
                    yield shard.links(part.slice(first, 5000), asks == 2)


def _queries(held: DataFrame, shards: int) -> DataFrame:
    """Each vector once for its own shard (``asks`` 1) and for every second other one (2), so that any two shards meet once."""
    home, ahead = F.col("home"), F.col("ahead")
    # With an even number, the shard straight across is asked from one side only.
    farthest = F.when((home < shards // 2) & F.lit(shards % 2 == 0), shards // 2).otherwise((shards - 1) // 2)
    sent = held.withColumnRenamed("shard", "home").withColumn("ahead", F.explode(F.sequence(F.lit(0), farthest)))
    return sent.select("vec_id", "copies", "embedding", ((home + ahead) % shards).alias("shard"), F.when(ahead == 0, 1).otherwise(2).alias("asks"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more and group what the links connect.

    Returns ``vec_id, n_links, component_id, kept`` for every row of
    ``vectors``: the number of other rows linked directly, the smallest
    ``vec_id`` that links reach, and whether that is the row's own. Vectors
    that are null, empty, all zero or hold a null, infinite or not-a-number
    component link with nothing, and neither do rows without a ``vec_id``.
    All other vectors must have one length. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    linkable = F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = rows.filter(linkable)
    classes, _ = save_scratch(usable.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    shards = max(SHARDS, math.ceil(classes.count() / SHARD_ROWS))

    named = classes.select(F.col("class_id").alias("vec_id"), "copies", "embedding")
    held = named.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"))
    dealt = held.unionByName(_queries(held, shards)).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
    found, _ = save_scratch(dealt.mapInArrow(lambda batches: _search(batches, threshold, recall), FOUND), "vector-links")

    components = connected_components(found.select("vec_id", F.explode("joined").alias("other")), "vec_id", "other").toDF("class_id", "component")
    counts = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("links").alias("links"))
    by_class = (
        classes.join(counts, "class_id", "left")
        .join(components, "class_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component"))
    )
    linked = usable.join(by_class, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    unlinked = rows.filter(~linkable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(unlinked).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
