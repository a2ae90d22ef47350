"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its word shingles. One pass over the texts keeps
the minimum of the set under several hundred hash functions: groups of eight
minima form the bands that bring candidates together, and of every minimum
only the low bits stay, packed into 64-bit words. The similarity of a
candidate pair is estimated by counting equal bits and correcting for those
that agree by chance; pairs that may reach the threshold are confirmed on
their full shingle sets.

Equal sets are merged before anything is compared. In a band's bucket every
member is first compared with the smallest one only, which joins a group of
thousands of near copies with as many comparisons. Buckets that then still
hold different components may hide links between members that are not close
enough to the smallest one. Such members are compared with each other in blocks
of bounded size, by their bits first, and a task returns only the links.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.words import inside_one_text, numbered_words, odd_constants, text_slices, window_hashes, word_hashes
from clickfold.operators.components import connected_components
from clickfold.sources.storage import save_scratch

ROWS = 8
KEPT_BITS = 2
#: Chance that a pair right at the threshold shares no band.
MISSED = 1e-6
#: Documents on each side of a comparison in one task.
BLOCK = 400
SKETCH = "row bigint, doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>, bits array<bigint>"


def band_count(percent: int) -> int:
    """Bands needed for ``MISSED``, in multiples of eight so that the bits fill 64-bit words."""
    agree = (percent / 100) ** ROWS
    return 8 * math.ceil(math.log(MISSED) / math.log1p(-agree) / 8) if agree < 1 else 8


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; a text with fewer words is one shingle, one without words none."""
    words = numbered_words(texts, lower=True)
    hashes = word_hashes(words.vocabulary)[words.codes]
    windows = window_hashes(hashes, length)
    sets = []
    for start, stop in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if stop - start >= length:
            sets.append(np.unique(windows[start : stop - length + 1]))
        elif stop > start:
            sets.append(window_hashes(np.append(hashes[start:stop], np.uint64(stop - start)), stop - start + 1))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set, in blocks that fit the processor's cache."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 512):
        np.minimum(least, (factors[:, None] * folded[None, start : start + 512]).min(axis=1), out=least)
    return least


def _sketches(batches, length: int, bands: int):
    factors = odd_constants(bands * ROWS, 11).astype(np.uint32)
    weights, offsets = odd_constants(ROWS, 12), odd_constants(bands, 13)
    row = TaskContext.get().partitionId() << 33
    for part in text_slices(batches):
        sets = shingle_sets(part.column("text"), length)
        keys, bits = [], []
        for shingles in sets:
            if not len(shingles):
                keys.append([]), bits.append([])
                continue
            least = minima(shingles, factors)
            mixed = (least.reshape(bands, ROWS) * weights).sum(axis=1, dtype=np.uint64) * offsets + offsets
            keys.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
            low = least ^ (least >> np.uint32(16))
            planes = [np.packbits((low >> np.uint32(i)).astype(np.uint8) & 1).view(np.int64) for i in range(KEPT_BITS)]
            bits.append(np.concatenate(planes))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(row, row + len(sets)), pa.int64()),
                part.column("doc_id"),
                part.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(bits, pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "text_hash", "n_shingles", "digest", "bands", "bits"],
        )
        row += len(sets)


def estimated_similarity(left: Column, right: Column, hashes: int) -> Column:
    """Share of equal minima, estimated from the packed low bits.

    Unequal minima agree in all kept bits with a chance of 2 to the power of
    minus their number; the estimate removes that share.
    """
    words = hashes // 64
    different = functools.reduce(
        lambda a, b: a + b,
        [
            F.bit_count(functools.reduce(lambda a, b: a.bitwiseOR(b), [left[i + p * words].bitwiseXOR(right[i + p * words]) for p in range(KEPT_BITS)]))
            for i in range(words)
        ],
    )
    chance = 0.5**KEPT_BITS
    return (1 - different / hashes - chance) / (1 - chance)


def least_estimate(percent: int, hashes: int) -> float:
    """Five standard deviations below the threshold, for a pair that just reaches it."""
    chance = 0.5**KEPT_BITS
    equal = percent / 100 * (1 - chance) + chance
    return percent / 100 - 5 * math.sqrt(equal * (1 - equal) / hashes) / (1 - chance)


def _confirmed(batches, length: int, percent: int):
    for part in text_slices(text_slices(batches, "left_text"), "right_text"):
        pairs = zip(shingle_sets(part.column("left_text"), length), shingle_sets(part.column("right_text"), length))
        keep = []
        for a, b in pairs:
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirm(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("right_text"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text")
    return both.mapInArrow(functools.partial(_confirmed, length=length, percent=percent), "a bigint, b bigint")


def _candidates_of_blocks(table: pa.Table, percent: int, hashes: int) -> list[tuple[int, np.ndarray]]:
    """Positions ``i`` and their later partners of another component whose bits agree often enough: across two blocks, or within one."""
    ids, components, block, sizes = (table[c].to_numpy() for c in ("set_id", "component", "block", "n_shingles"))
    bits = np.array(table["bits"].to_pylist(), np.int64).view(np.uint64).reshape(len(ids), KEPT_BITS, -1)
    most = hashes * (1 - 0.5**KEPT_BITS) * (1 - least_estimate(percent, hashes))
    across = block.min() != block.max()
    found = []
    for i in range(len(ids)):
        others = np.flatnonzero((components != components[i]) & (ids > ids[i]) & ((block != block[i]) | (not across)))
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        different = np.bitwise_count(np.bitwise_or.reduce(bits[others] ^ bits[i], axis=1)).sum(axis=1)
        found.append((i, others[different <= most]))
    return found


def _sets_with_candidates(table: pa.Table, percent: int, hashes: int) -> pa.Table:
    """The rows that have a candidate in this group."""
    needed = np.zeros(len(table), bool)
    for i, others in _candidates_of_blocks(table, percent, hashes):
        needed[others] = True
        needed[i] |= len(others) > 0
    return table.filter(pa.array(needed))


def _links_of_blocks(table: pa.Table, length: int, percent: int, hashes: int) -> pa.Table:
    """The candidates of a group whose full sets reach the threshold."""
    ids = table["set_id"].to_numpy()
    sets = shingle_sets(table["text"].combine_chunks(), length)
    found = []
    for i, others in _candidates_of_blocks(table, percent, hashes):
        for j in others.tolist():
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                found.append((ids[i], ids[j]))
    a, b = zip(*found) if found else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def links_in_families(unsettled: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int, hashes: int) -> DataFrame:
    """Links between sets of different components that share a bucket.

    ``unsettled`` has ``set_id, hub, component``, ``sets`` the bits and sizes,
    ``texts`` the texts. Sets connected by shared buckets form a family, which
    is cut into blocks; every two blocks of a family meet in one task. They
    meet by their bits first. Only sets with a candidate in such a meeting
    bring their text to it, so texts that share a template but are not
    alike are never moved.
    """
    families = connected_components(unsettled, "set_id", "hub").toDF("set_id", "family")
    members, _ = save_scratch(unsettled.select("set_id", "component").distinct().join(families, "set_id"), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = members.join(blocks, "family").join(sets, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    keys = ["family", "low", "high"]
    rows = met.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "component", "block", "n_shingles", "bits")
    select = functools.partial(_sets_with_candidates, percent=percent, hashes=hashes)
    needed, _ = save_scratch(rows.groupBy(*keys).applyInArrow(lambda table: select(table), rows.schema), "candidates")
    compare = functools.partial(_links_of_blocks, length=length, percent=percent, hashes=hashes)
    return needed.join(texts, "set_id").groupBy(*keys).applyInArrow(lambda table: compare(table), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``documents``. A component is named after its smallest ``doc_id``, the
    one that is kept. Letters A to Z count in either case. Null and empty
    texts have no shingles and link with nothing, and so do rows without a
    ``doc_id``; both are kept. Rows that share a ``doc_id`` are one document:
    they share a component, with the near copies of each of their texts.
    Other columns are ignored.
    """
    bands = band_count(percent)
    estimate = functools.partial(estimated_similarity, hashes=bands * ROWS)
    least = least_estimate(percent, bands * ROWS)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches, _ = save_scratch(texts.mapInArrow(functools.partial(_sketches, length=length, bands=bands), SKETCH), "sketches")

    usable = sketches.filter("doc_id is not null and n_shingles > 0")
    # A class of equal sets is compared by the sketch and text of one of its rows, and linked by its smallest document.
    first = usable.groupBy("digest").agg(F.min("row").alias("set_id"), F.min("doc_id").alias("class_id"))
    classes = usable.join(first.select("set_id", "class_id"), F.col("set_id") == F.col("row"))
    members = classes.select("set_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("set_id").alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared, _ = save_scratch(members.join(buckets, "band").select("band", "set_id", "hub"), "bands")
    compared = classes.select("set_id", "class_id", "doc_id", "text_hash", "n_shingles", "bits").join(shared, "set_id", "left_semi")
    sets, _ = save_scratch(compared, "sets")
    bits = sets.select("set_id", "bits")

    def alike(pairs: DataFrame) -> DataFrame:
        left, right = bits.toDF("a", "left_bits"), bits.toDF("b", "right_bits")
        scored = pairs.join(left, "a").join(right, "b")
        return scored.filter(estimate(F.col("left_bits"), F.col("right_bits")) >= least).select("a", "b")

    to_hubs, _ = save_scratch(alike(shared.filter("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()), "pairs")
    chosen = texts.join(sets.select("set_id", "doc_id", "text_hash"), ["doc_id", "text_hash"]).select("set_id", "text")
    candidates, _ = save_scratch(chosen.dropDuplicates(["set_id"]), "texts")
    links, _ = save_scratch(confirm(to_hubs, candidates, length, percent), "links")

    joined = connected_components(links, "a", "b").toDF("set_id", "component")
    placed = shared.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    unsettled, _ = save_scratch(placed.join(mixed.select("band"), "band", "left_semi").select("set_id", "hub", "component").distinct(), "unsettled")
    all_links = links.unionByName(links_in_families(unsettled, sets.select("set_id", "n_shingles", "bits"), candidates, length, percent, bands * ROWS))

    names = sets.select("set_id", "class_id")
    between = all_links.join(names.toDF("a", "left"), "a").join(names.toDF("b", "right"), "b").select("left", "right")
    repeated = sketches.filter("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    within = usable.select("doc_id", "digest").join(repeated, "doc_id").join(first, "digest").select(F.col("doc_id").alias("left"), F.col("class_id").alias("right"))
    components = connected_components(between.unionByName(within), "left", "right").toDF("class_id", "component")

    by_class = first.join(components, "class_id", "left").select("digest", F.coalesce("component", "class_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    found = usable.join(by_class, "digest").select(columns)
    empty = sketches.filter("doc_id is not null and n_shingles = 0").join(components.toDF("doc_id", "component"), "doc_id", "left")
    unnamed = sketches.filter("doc_id is null").withColumn("component_id", F.col("doc_id"))
    rows = found.unionByName(empty.withColumn("component_id", F.coalesce("component", "doc_id")).select(columns)).unionByName(unnamed.select(columns))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document left of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` and its text are left once. Rows without a ``doc_id`` all stay.
    """
    kept = near_duplicates(documents, length, percent).filter("kept and doc_id is not null").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*documents.columns).unionByName(documents.filter("doc_id is null"))
