"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

The vectors are dealt into shards of about ``SHARD_ROWS`` rows. Each shard gets
a directed graph: a greedy search from the centre proposes neighbours for every
vector, and relaxed distance pruning keeps an edge only if no kept neighbour is
``ALPHA`` times closer to its end, so the edges point in diverse directions. A
beam search answers each block of queries on every shard's graph, and the best
results of all shards are merged. Every vector is indexed.

Largest inner product becomes smallest distance with one more dimension, which
fills each vector up to the longest one's norm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.storage import stored

SHARD_ROWS = 8192
QUERY_ROWS = 1024
DEGREE = 32
#: Points kept while building a graph and while answering a query.
BEAM, SEARCH_BEAM = 96, 192
ALPHA = 1.2


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` to its own rows of ``b``."""
    return np.square(b - a[:, None]).sum(axis=2)


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points met from ``entry``: indices (-1: none) and distances,
    nearest first. Each step visits the neighbours of every query's nearest
    point that was not expanded yet, until the beam holds none."""
    n = len(queries)
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    ids[:, 0], far[:, 0] = entry, np.square(queries - points[entry]).sum(axis=1)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    while True:
        waiting = ~done & (ids >= 0)
        rows = np.flatnonzero(waiting.any(axis=1))
        if not len(rows):
            return ids, far
        at = waiting[rows].argmax(axis=1)
        done[rows, at] = True
        near = graph[ids[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        gap = np.where(new, _distances(queries[rows], points[near]), np.inf)
        every_far = np.concatenate([far[rows], gap], axis=1)
        best = np.argsort(every_far, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(every_far, best, 1)
        ids[rows] = np.where(np.isfinite(far[rows]), np.take_along_axis(np.concatenate([ids[rows], near], axis=1), best, 1), -1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros_like(new)], axis=1), best, 1)


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` neighbours for each point, from its candidates (-1: none)."""
    out = np.full((len(of), DEGREE), -1)
    for start in range(0, len(of), 1024):
        own, near = of[start : start + 1024], candidates[start : start + 1024]
        there = points[near]
        gap = np.where((near >= 0) & (near != own[:, None]), _distances(points[own], there), np.inf)
        rows = np.arange(len(own))
        for k in range(DEGREE):
            pick = gap.argmin(axis=1)
            open_ = np.isfinite(gap[rows, pick])
            if not open_.any():
                break
            chosen = near[rows, pick]
            out[start + rows[open_], k] = chosen[open_]
            between = _distances(points[chosen], there)
            gap[(ALPHA**2 * between <= gap) | (near == chosen[:, None])] = np.inf
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every point and the entry point, the one nearest the mean."""
    n = len(points)
    entry = int(np.square(points - points.mean(axis=0)).sum(axis=1).argmin())
    graph = np.full((n, DEGREE), -1)
    order = np.random.default_rng(n).permutation(n)
    order = np.r_[entry, order[order != entry]]
    start, size = 1, 1
    while start < n:
        batch = order[start : start + size]
        met, _ = beam_search(points, graph, entry, points[batch])
        graph[batch] = robust_prune(points, batch, met)
        source, end = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, end = source[end >= 0], end[end >= 0]
        gap = np.square(points[source] - points[end]).sum(axis=1)
        by_end = np.lexsort((source, gap, end))
        source, end = source[by_end], end[by_end]
        targets, first = np.unique(end, return_index=True)
        place = np.arange(len(end)) - np.repeat(first, np.diff([*first, len(end)]))
        back = np.full((len(targets), 2 * DEGREE), -1)
        kept = place < back.shape[1]
        back[np.searchsorted(targets, end[kept]), place[kept]] = source[kept]
        every = np.concatenate([graph[targets], back], axis=1)
        full = (every >= 0).sum(axis=1) > DEGREE
        graph[targets[full]] = robust_prune(points, targets[full], every[full])
        graph[targets[~full]] = np.take_along_axis(every[~full], np.argsort(every[~full] < 0, axis=1, kind="stable")[:, :DEGREE], 1)
        start, size = start + size, min(2 * size, 1024)
    return graph, entry


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _index(table: pa.Table) -> pa.Table:
    """One shard's rows as one row: distinct vectors, their ids and the graph."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    flat = (vectors.flatten().to_numpy() + 0.0).reshape(len(ids), -1)
    points, owner = np.unique(flat, axis=0, return_inverse=True)
    by_point = np.lexsort((ids, owner.ravel()))
    starts = np.searchsorted(owner.ravel()[by_point], np.arange(len(points) + 1))
    norms = np.square(points).sum(axis=1)
    lifted = np.c_[points, np.sqrt(np.maximum(norms.max() - norms, 0))].astype(np.float32)
    graph, entry = build_graph(lifted)
    parts = [ids[by_point], starts, points, lifted, graph.astype(np.int32)]
    return pa.table({
        "width": table.column("width")[:1], "shard": table.column("shard")[:1], "entry": pa.array([entry], pa.int32()),
        **{name: pa.array([p.tobytes()], pa.binary()) for name, p in zip(("ids", "starts", "points", "lifted", "graph"), parts, strict=True)},
    })


def _search(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                width = part["width"].as_py()
                ids, starts, points = (np.frombuffer(part[k].as_buffer(), t) for k, t in (("ids", np.int64), ("starts", np.int64), ("points", np.float64)))
                points = points.reshape(-1, width)
                lifted = np.frombuffer(part["lifted"].as_buffer(), np.float32).reshape(-1, width + 1)
                graph = np.frombuffer(part["graph"].as_buffer(), np.int32).reshape(-1, DEGREE)
                asked = np.asarray(part["query_ids"].values)
                queries = np.asarray(part["queries"].values.flatten()).reshape(-1, width)
                length = np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
                radius = np.sqrt(np.square(lifted[0].astype(np.float64)).sum())
                near, _ = beam_search(lifted, graph, part["entry"].as_py(), np.c_[queries / length * radius, np.zeros(len(queries))].astype(np.float32), max(SEARCH_BEAM, 4 * count))
                for at, query in enumerate(queries):
                    met = near[at][near[at] >= 0]
                    score = (points[met] * query).sum(axis=1)
                    sizes = np.minimum(starts[met + 1] - starts[met], count + 1)
                    found = np.concatenate([ids[starts[m] : starts[m] + s] for m, s in zip(met, sizes, strict=True)])
                    score = np.repeat(score, sizes)
                    best = np.lexsort((found, -score))
                    best = best[found[best] != asked[at]][:count]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), asked[at])), pa.array(found[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``count`` best other rows.

    Both tables hold ``vec_id`` and ``embedding``. The score is the inner product
    in double precision; equal scores go to the smaller ``vec_id``. Vectors that
    are null, zero, or hold a null or non-finite component take no part, and
    vectors of different length are not compared. Equal vectors share one place
    in a graph, so copies do not crowd out others.
    """
    embedding = F.col("embedding").cast("array<double>")
    width = F.size("embedding").alias("width")
    rows = vectors.where(_valid(F.col("embedding"))).select("vec_id", embedding.alias("vector"), width)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    graphs = stored(
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("width", "shard")
        .applyInArrow(_index, "width int, shard int, entry int, ids binary, starts binary, points binary, lifted binary, graph binary"),
        "graphs",
    )
    asked = queries.where(_valid(F.col("embedding"))).select("vec_id", embedding.alias("vector"), width)
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(-(-queries.count() // QUERY_ROWS) or 1))
    blocks = asked.groupBy("width", block.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("q"))
    pairs = blocks.select("width", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("q.vec_id").alias("query_ids"), F.col("q.vector").alias("queries"))
    found = pairs.join(graphs, ["width", "shard"]).mapInArrow(_search(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
