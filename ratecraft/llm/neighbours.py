"""Approximate nearest neighbours by inner product on sharded, pruned proximity graphs.

Vectors of similar length are dealt into shards of bounded size, since a graph finds the largest
inner products best among equally long vectors. Shards are few and large, as every query searches
each of them: the cost of a search grows with the square root of a graph's size, but in
proportion to the number of graphs. In each shard, greedy
beam searches over the growing graph propose neighbours for every vector, and relaxed
distance pruning keeps a diverse few: a candidate goes if a kept neighbour is closer to it
than the vector itself, by the factor ``RELAX``. One more coordinate makes all vectors
equally long, so that the largest inner product is the smallest distance. Queries run a
beam search in every shard, in blocks, and the best results of all shards are merged.

Equal vectors share one place in a graph; as ties go to the smaller id, the smallest ids of
each are enough. Edge cases: vectors that are NULL, empty, zero, or hold NULL or non-finite
components take no part; vectors meet only others of their dimension; an empty table gives
an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.common import stage

SHARD, LEAST_SHARDS = 32768, 8  # most vectors per graph, about, and least number of graphs
COMPONENTS = 1 << 22  # most vector components per graph, about: 32 MB in double precision
RANGES = 1024  # ranges of length at most; larger tables split them by a hash of the id
STRETCH = 1.25  # the longest vector of a shard is at most this many times as long as its shortest
QUERY_BLOCK = 8192  # queries that search a shard in one task, on average
SEARCH_ROWS = 1024  # queries that advance together
DEGREE, BEAM, RELAX = 28, 64, 1.2
BREADTH = 1.3  # results that a search keeps, per square root of the graph's size, and ``BEAM`` at least


def usable(vector: Column) -> Column:
    """Whether every component is a finite number and one of them is not zero."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


class ProximityGraph:
    """A directed graph over distinct vectors; row ``i`` of ``edges`` holds its neighbours."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        lengths = np.einsum("ij,ij->i", points, points)
        self.points = np.column_stack([points, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
        self.entry = int(((self.points - self.points.mean(0)) ** 2).sum(1).argmin())
        self.edges = self._build() if edges is None else edges

    def _build(self) -> np.ndarray:
        n = len(self.points)
        self.edges = np.full((n, DEGREE), -1, np.int32)
        order = np.random.default_rng(n).permutation(n)
        order = np.concatenate([[self.entry], order[order != self.entry]])
        done, size = 1, 1
        while done < n:
            size = min(2 * size, SEARCH_ROWS)
            batch = order[done:done + size]
            near, _ = self.search(self.points[batch])
            # Batch members cannot find each other in the graph yet, so they are offered directly.
            peers = np.argsort(self._apart(self.points[batch], self.points[batch]), axis=1)[:, 1:9]
            self._link(batch, np.column_stack([near, batch[peers]]))
            done += size
        self._link(order, self.edges[order])
        return self.edges

    @property
    def width(self) -> int:
        """Results that a search has to keep to find the nearest ones in a graph of this size."""
        return min(len(self.points), max(BEAM, math.ceil(BREADTH * math.sqrt(len(self.points)))))

    @staticmethod
    def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a**2).sum(-1)[..., :, None] + (b**2).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2)

    def _link(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Give ``rows`` their pruned neighbours, and offer each back to its neighbours."""
        for start in range(0, len(rows), SEARCH_ROWS):
            part = slice(start, start + SEARCH_ROWS)
            self.edges[rows[part]] = self._prune(rows[part], candidates[part])
        source, target = np.repeat(rows, DEGREE), self.edges[rows].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for lo in range(0, int(place.max(initial=-1)) + 1, DEGREE):
            now = (place >= lo) & (place < lo + DEGREE)
            offered = np.full((len(nodes), DEGREE), -1, np.int64)
            offered[np.searchsorted(nodes, target[now]), place[now] - lo] = source[now]
            some = offered[:, 0] >= 0
            both = np.column_stack([self.edges[nodes[some]], offered[some]])
            for start in range(0, len(both), SEARCH_ROWS):
                part = slice(start, start + SEARCH_ROWS)
                self.edges[nodes[some][part]] = self._prune(nodes[some][part], both[part])

    def _prune(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Nearest candidates first, each dropping those that lie closer to it than to the row."""
        candidates = np.sort(candidates, axis=1)
        missing = (candidates < 0) | (candidates == rows[:, None])
        missing[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        own, others = self.points[rows][:, None, :], self.points[candidates]
        away = self._apart(own, others)[:, 0]
        away[missing] = np.inf
        between = self._apart(others, others) * RELAX**2
        kept = np.full((len(rows), DEGREE), -1, np.int32)
        line = np.arange(len(rows))
        for k in range(DEGREE):
            best = away.argmin(1)
            alive = np.isfinite(away[line, best])
            if not alive.any():
                break
            kept[alive, k] = candidates[line, best][alive]
            away[(between[line, best] <= away) | (np.arange(away.shape[1]) == best[:, None])] = np.inf
        return kept

    def search(self, queries: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest points found for each query (-1 where fewer), nearest first."""
        n, rows = len(queries), np.arange(len(queries))
        beam = np.full((n, width), -1, np.int64)
        away = np.full((n, width), np.inf, np.float32)
        beam[:, 0], away[:, 0] = self.entry, ((queries - self.points[self.entry]) ** 2).sum(1)
        open_ = np.ones((n, width), bool)
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, [self.entry, -1]] = True
        while True:
            waiting = np.where(open_, away, np.inf)
            best = waiting.argmin(1)
            active = np.flatnonzero(np.isfinite(waiting[rows, best]))
            if not len(active):
                return beam, away
            open_[active, best[active]] = False
            near = self.edges[beam[active, best[active]]].astype(np.int64)
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            gap = self.points[near] - queries[active][:, None, :]
            distance = np.where(fresh, np.einsum("ijk,ijk->ij", gap, gap), np.inf)
            all_away = np.column_stack([away[active], distance])
            top = np.argsort(all_away, axis=1, kind="stable")[:, :width]
            away[active] = np.take_along_axis(all_away, top, 1)
            beam[active] = np.take_along_axis(np.column_stack([beam[active], np.where(fresh, near, -1)]), top, 1)
            open_[active] = np.take_along_axis(np.column_stack([open_[active], fresh]), top, 1)


def build_index(vectors: DataFrame, id_name: str, vector_name: str, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, up to ``k + 1`` smallest ids of each, and its graph."""
    rows = vectors.select(F.col(id_name).cast("long").alias("id"), F.col(vector_name).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    keyed = rows.withColumn("dimension", F.size("vector")).withColumn("shard", _shard(rows))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        points = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((ids, *points.T))
        ids, points = ids[order], points[order]
        new = np.concatenate([[True], (points[1:] != points[:-1]).any(1)])
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        members = pa.array([ids[place <= k]]), pa.array([(np.cumsum(new) - 1)[place <= k]])
        graph = ProximityGraph(points[new])
        flat = lambda values, kind: pa.array([values.ravel()], pa.list_(kind))
        return pa.table(
            [*(pa.array([part.as_py()], kind) for part, kind in zip(key, (pa.int64(), pa.int32()))), *members, flat(points[new], pa.float64()), flat(graph.edges, pa.int32())],
            ["shard", "dimension", "ids", "places", "points", "edges"],
        )

    schema = "shard long, dimension int, ids array<long>, places array<long>, points array<double>, edges array<int>"
    return stage(keyed.groupBy("shard", "dimension").applyInArrow(build, schema), "vector-index")


def _shard(rows: DataFrame) -> Column:
    """Shard number of a vector: its range of lengths, a part of that, and its order of length."""
    count, components = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    shards = max(LEAST_SHARDS, math.ceil(count / SHARD), math.ceil(components / COMPONENTS))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, c: a + c * c))
    length = F.greatest(F.least(length, F.lit(1e300)), F.lit(1e-300))
    # A millionth of the length, taken from the id, spreads vectors of equal length.
    spread = length * (1 + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 40))
    ranges = min(shards, RANGES)
    edges = rows.agg(F.percentile_approx(spread, [i / ranges for i in range(1, ranges)], 10 * RANGES)).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < spread)) if edges else F.lit(0)
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(math.ceil(shards / ranges)))
    order = F.round(F.ln(length) / math.log(STRETCH)) + 4096  # vectors of length 1, give or take a rounding error, stay together
    return ((place * F.lit(1 << 40) + part * F.lit(1 << 14)) + order).cast("long")


def nearest(index: DataFrame, queries: DataFrame, id_name: str, vector_name: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    Scores are exact inner products in double precision; a query never finds its own id.
    """
    asked = queries.select(F.col(id_name).cast("long").alias("id"), F.col(vector_name).cast("array<double>").alias("vector"))
    asked = asked.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("dimension", F.size("vector"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = F.broadcast(index.select(*(F.col(c).alias(c) for c in ("shard", "dimension"))))  # one row per graph
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).join(shards, "dimension")
    key = ["shard", "dimension", "block"]

    def search(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(shard) and len(wanted):
            ids, places, points, edges = (np.asarray(shard[c].combine_chunks().flatten()) for c in ("ids", "places", "points", "edges"))
            asking = np.asarray(wanted["id"])
            vectors = np.asarray(wanted["vector"].combine_chunks().flatten()).reshape(len(asking), -1)
            points = points.reshape(-1, vectors.shape[1])
            graph = ProximityGraph(points, edges.reshape(len(points), -1))
            first = np.searchsorted(places, np.arange(len(points) + 1))
            for start in range(0, len(asking), SEARCH_ROWS):
                part = vectors[start:start + SEARCH_ROWS]
                beam, _ = graph.search(np.column_stack([part, np.zeros(len(part))]).astype(np.float32), graph.width)
                for query, vector, near in zip(asking[start:start + SEARCH_ROWS], part, beam):
                    near = near[near >= 0]
                    own = np.concatenate([np.arange(first[p], first[p + 1]) for p in near])
                    score = np.repeat((points[near] * vector).sum(1), first[near + 1] - first[near])
                    own, score = own[ids[own] != query], score[ids[own] != query]
                    top = np.lexsort((ids[own], -score))[:k]
                    found.append((np.full(len(top), query), ids[own][top], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    hits = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
