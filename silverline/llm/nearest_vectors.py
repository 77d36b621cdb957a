"""Approximate nearest neighbours: a small-world graph per shard of vectors, the shards' results merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm.common import saved
from silverline.llm.small_world import SmallWorld
from silverline.plans.tables import table

SHARD_ROWS = 8192  # distinct vectors to a graph, on average
QUERY_BLOCK = 2048


def _matrix(column: pa.Array, kind) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def _graph(shard: pa.Table) -> pa.Table:
    """Index one shard. A further coordinate gives all vectors one length, so that nearest means largest product."""
    shard = shard.combine_chunks().sort_by("vector_key")
    vectors = _matrix(shard["vector"].chunk(0), np.float64)
    squares = np.einsum("nd,nd->n", vectors, vectors)
    longest = np.sqrt(squares.max())
    level = np.sqrt(np.maximum(longest**2 - squares, 0))
    graph = SmallWorld.build((np.column_stack([vectors, level]) / longest).astype(np.float32))
    return pa.table({
        "shard": shard["shard"].slice(0, 1), "entry": pa.array([graph.entry], pa.int64()),
        "keys": pa.array([shard["vector_key"].to_pylist()], pa.list_(pa.int64())),
        "points": pa.array([graph.vectors.tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "links": pa.array([[layer.tobytes() for layer in graph.layers]], pa.list_(pa.binary()))})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys = row.column("keys").flatten().to_numpy()
                shaped = lambda blob, kind: np.frombuffer(blob, kind).reshape(len(keys), -1)
                graph = SmallWorld(shaped(row.column("points")[0].as_buffer(), np.float32),
                                   [shaped(x.as_buffer(), np.int32) for x in row.column("links")[0].values],
                                   row.column("entry")[0].as_py())
                vectors = shaped(row.column("vectors")[0].as_buffer(), np.float64)
                asked = row.column("queries")[0].values
                ids, wanted = asked.field("query_id").to_numpy(), _matrix(asked.field("query"), np.float64)
                for at in range(0, len(ids), 256):
                    block = wanted[at:at + 256]
                    found = graph.nearest(np.column_stack([block, np.zeros(len(block))]).astype(np.float32))
                    query, place = np.nonzero(found >= 0)
                    found = found[query, place]
                    scores = np.einsum("ed,ed->e", block[query], vectors[found])
                    order = np.lexsort((-scores, query))
                    query, found, scores = query[order], found[order], scores[order]
                    # The k-th best score and its ties stay: a vector's ids, which are joined later, decide among them.
                    rank = np.arange(len(query)) - np.searchsorted(query, query)
                    kth = np.full(len(block), -np.inf)
                    kth[query[rank == k]] = scores[rank == k]
                    good = scores >= kth[query]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at + query[good]]), pa.array(keys[found[good]]), pa.array(scores[good])],
                        ["query_id", "vector_key", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` with the largest inner product to each row where ``is_query``.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller vec_id; a query's own row is no
    candidate. Vectors that are null or all zero, or hold a null, NaN or infinity, take no part, nor do those without an
    id or with another length than most. Equal vectors are indexed once, by the ``k + 1`` smallest of their ids, of
    which no query needs more. Repeated rows of one id count once. Other columns are ignored.

    Every query asks every shard, in blocks of ``QUERY_BLOCK``.
    """
    spark = vectors.sparkSession
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), exact.alias("vector"), is_query.alias("asks"))
             .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    usual = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    valid = valid.where(F.size("vector") == (usual["length"] if usual else 0))

    # -0.0 and 0.0 are equal numbers but hash apart.
    keyed = saved(valid.withColumn("vector_key", F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0)))), "vectors")
    first = Window.partitionBy("vector_key").orderBy("vec_id")
    members = (keyed.select("vector_key", "vec_id").distinct()
               .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place"))
    single = keyed.groupBy("vector_key").agg(F.first("vector").alias("vector"))
    shards = max(1, -(-(usual["count"] if usual else 0) // SHARD_ROWS))
    graphs = saved(single.withColumn("shard", F.pmod(F.xxhash64("vector_key"), F.lit(shards)).cast("int"))
                   .groupBy("shard").applyInArrow(
        _graph, "shard int, entry long, keys array<long>, points binary, vectors binary, links array<binary>"), "vector-graphs")

    asking = keyed.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["query_id"])
    blocks = max(1, -(-asking.count() // QUERY_BLOCK))
    asked = (asking.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    hits = (asked.join(graphs, "shard").repartition(shards * blocks, "shard", "block")
            .mapInArrow(_search(k), "query_id long, vector_key long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.join(members, "vector_key").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
