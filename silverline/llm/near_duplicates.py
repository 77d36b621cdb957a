"""Near-duplicate documents: bottom-k sketches propose pairs, full shingle sets confirm them.

One hash function orders all shingles, and a document retains its ``k`` smallest. Inverted lists of the retained
values tell which documents overlap. Two devices keep that linear when a list is long:

* a document enters only the lists of its rarest retained values, as many as any similar document must share one of;
* each list compares its members with one hub, the member whose values are most common in the corpus, not with each
  other. Members that this leaves in different components are compared through the rarest shingles of their full sets,
  where positions in the order bound the overlap; that step loses no pair and finds few.

A pair is linked only when its full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import let, saved
from silverline.llm.components import connected_components
from silverline.llm.shingles import mixed, shingle_sets
from silverline.plans.tables import table

RETAINED = 24  # sketch size
_MISS = 1e-9  # accepted chance that a sketch hides a pair at the threshold
_ORDER_BITS = 18  # shingle frequencies are counted in 2**18 cells; they only set an order, so sharing a cell is harmless


def _sure_overlap(percent: int, k: int = RETAINED) -> int:
    """How many of the union's ``k`` smallest values a pair at the threshold shares, but for a chance of ``_MISS``."""
    share, below = percent / 100, 0.0
    for m in range(k + 1):
        below += comb(k, m) * share**m * (1 - share) ** (k - m)
        if below > _MISS:
            return m
    return k


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), flat.view(np.int64))


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, kept = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                counts.append(len(s))
                first.append(np.sum(mixed(s, 1), dtype=np.uint64))
                second.append(np.sum(mixed(s, 2), dtype=np.uint64))
                kept.append(s[:RETAINED])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                 _arrays(kept)], ["doc_id", "n", "set_a", "set_b", "sketch"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = list(shingle_sets(part.column("text"), width))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _arrays(sets)], ["rep", "shingles"])
    return run


def _rarest(order: np.ndarray, percent: int):
    """Each set's rarest shingles, so many that every similar set shares one, with how many are left from there on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("shingles").offsets.to_numpy()
            values = batch.column("shingles").values.to_numpy(zero_copy_only=False)
            keys, left = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                s = values[a:b]
                n = len(s)
                ranked = s[np.lexsort((s, order[s & ((1 << _ORDER_BITS) - 1)]))][:n + (-percent * n) // 100 + 1]
                keys.append(ranked)
                left.append(n - np.arange(len(ranked)))
            sizes = [len(k) for k in keys]
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)), batch.column("rep").take(pa.array(rows)),
                 batch.column("component").take(pa.array(rows)), pa.array(np.repeat(np.diff(offsets), sizes).astype(np.int64)),
                 pa.array((np.concatenate(left) if left else np.zeros(0)).astype(np.int64))],
                ["value", "rep", "component", "n", "left"])
    return run


def _alike(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` with ``shared`` common members reach the similarity."""
    return 100 * shared >= percent * (n + m - shared)


def _maybe_alike(a: Column, b: Column, percent: int) -> Column:
    """The estimate from the union's sketch: false only where the pair is surely below the threshold.

    Sketches that hold a whole set each, because it is small, give the exact similarity instead.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, RETAINED)
    shared = let(union, lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)))
    whole = (F.size(a) < RETAINED) & (F.size(b) < RETAINED)
    return F.when(whole, _alike(F.size(F.array_intersect(a, b)), F.size(a), F.size(b), percent)) \
        .otherwise(shared >= _sure_overlap(percent))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sketches don't rule out that they are alike."""
    sketch_of = lambda name: classes.select(F.col("rep").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    return (pairs.join(sketch_of("b"), "b").join(sketch_of("a"), "a")
            .where(_maybe_alike(F.col("sketch_a"), F.col("sketch_b"), percent)).select("a", "b"))


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that two bytes of each shingle don't tell apart well enough; most pairs below the threshold go.

    A shingle of one set whose two bytes are in none of the other's is surely not there, which bounds the overlap.
    """
    brief = F.array_distinct(F.transform("shingles", lambda x: (x.bitwiseAND(0xFFFF) - 0x8000).cast("short")))
    of = lambda name: sets.select(F.col("rep").alias(name), F.size("shingles").alias(f"n_{name}"), brief.alias(f"brief_{name}"))
    most = F.least(F.col("n_a") - F.size(F.array_except("brief_a", "brief_b")), F.col("n_b") - F.size(F.array_except("brief_b", "brief_a")))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(_alike(most, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough. Only the sets that occur in a pair are moved."""
    pairs = saved(pairs.select("a", "b").distinct(), "candidate-pairs")
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct(), "rep", "left_semi")
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_alike(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents ``doc_id, text`` whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (doc_id = component_id). Shingles ignore the case of A-Z. A text with fewer words than
    ``width`` has its whole sequence as its one shingle. A null or blank text has none and is linked with nothing. A row without doc_id
    is linked with nothing and kept. Rows that share a doc_id are one document: they get one component, and are kept or
    dropped together. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.mapInArrow(_sketches(width), "doc_id long, n long, set_a long, set_b long, sketch array<long>"),
                     "sketches")
    # Equal sets form one class, which its smallest doc_id represents from here on.
    classes = saved(sketches.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "set_a", "set_b")
                    .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")), "sketch-classes")

    sure = _sure_overlap(percent)
    values = classes.select("rep", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    held = F.least(F.col("n"), F.lit(RETAINED))
    needed = F.when(F.col("n") < RETAINED, F.ceil(F.col("n") * percent / 100)).otherwise(sure)
    listed = saved(
        values.join(common, "value").groupBy("rep", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("ranked"), F.sum("df").alias("popularity"))
        # Values that no other document holds come first in the order and use up places.
        .withColumn("places", (F.size("ranked") - needed + 1).cast("int"))
        .where((F.col("places") > 0) & (held > 0))
        .select("rep", "n", "popularity", F.explode(F.slice("ranked", F.lit(1), F.col("places"))).alias("entry"))
        .select("rep", "n", "popularity", F.col("entry.value").alias("value")), "sketch-lists")

    hubs = (listed.groupBy("value")
            .agg(F.max(F.struct("popularity", (-F.col("rep")).alias("minus_rep"), "n")).alias("hub"), F.count("*").alias("size"))
            .where("size > 1").select("value", (-F.col("hub.minus_rep")).alias("hub"), F.col("hub.n").alias("hub_n")))
    stars = (listed.join(hubs, "value")
             .where((F.col("rep") != F.col("hub"))
                    & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")))
             .select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct())

    crowded = hubs.select("value")
    wanted = listed.join(crowded, "value", "left_semi").select(F.col("rep").alias("doc_id")).distinct()
    # A row of its own for each text keeps the links of all texts of one doc_id.
    sets = saved(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
                 .mapInArrow(_full_sets(width), "rep long, shingles array<long>"), "shingle-sets")
    links = saved(_confirmed(_likely(stars, classes, percent), sets, percent), "star-links")
    groups = saved(connected_components(links), "star-components")

    across = _likely(_across(listed, groups, sets, percent), classes, percent)
    links = links.unionByName(_confirmed(_close(across, sets, percent), sets, percent))
    groups = connected_components(links)

    named = (classes.select("n", "set_a", "set_b", "rep")
             .join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
             .select("n", "set_a", "set_b", F.coalesce("component", "rep").alias("component")))
    found = (sketches.select("doc_id", "n", "set_a", "set_b").join(named, ["n", "set_a", "set_b"], "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _across(listed: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be alike though the hubs of their lists left them in different components.

    Similar sets share one of their rarest shingles, in any fixed order of shingles. What follows the first shared one
    in either set bounds the overlap, which settles nearly all pairs of a crowded list without looking at the sets.
    """
    groups = groups.select(F.col("node").alias("rep"), "component")
    named = listed.select("value", "rep").join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    split = named.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_sets = saved(
        sets.join(named.join(split, "value", "left_semi").select("rep", "component").distinct(), "rep"), "open-sets")
    cells = (open_sets.select(F.explode("shingles").alias("value"))
             .groupBy(F.col("value").bitwiseAND((1 << _ORDER_BITS) - 1).cast("int").alias("cell")).count().toArrow())
    order = np.zeros(1 << _ORDER_BITS, np.int64)
    order[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    keys = saved(open_sets.mapInArrow(_rarest(order, percent), "value long, rep long, component long, n long, left long"),
                 "rare-shingles")

    def least_overlap(n: Column, m: Column) -> Column:
        return F.ceil((n + m) * percent / (100 + percent) - 1e-9)

    lists = keys.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("n").alias("least_n")).where("low < high")
    fit = keys.join(lists.select("value", "least_n"), "value").where(
        F.col("left") >= least_overlap(F.col("n"), F.greatest("least_n", F.ceil(F.col("n") * percent / 100))))
    one, other = fit.alias("x"), fit.alias("y")
    return (one.join(other, (F.col("x.value") == F.col("y.value")) & (F.col("x.rep") < F.col("y.rep"))
                     & (F.col("x.component") != F.col("y.component"))
                     & (F.least("x.left", "y.left") >= least_overlap(F.col("x.n"), F.col("y.n"))))
            .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, 85 % alike."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), width=3, percent=85)
