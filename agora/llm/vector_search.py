"""Approximate nearest neighbours on pruned proximity graphs.

Vectors are dealt to shards by a hash of their id. Each shard gets a directed
graph: a vector is linked to neighbours that a greedy search of the graph so
far proposes, of which those are kept that no kept neighbour is clearly
closer to. A query walks each shard's graph with a beam of the best vectors
so far, and the shards' answers are merged. Searches of many vectors run at
once in NumPy. Equal vectors are one node that carries their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEGREE = 32
BUILD_BEAM = 64
BEAM = 384
RELAX = 1.2
AT_ONCE = 256  # vectors searched or linked together
STEPS = 8  # nodes that a search leaves at once
SHARD_ROWS = 10_000


@dataclass
class Graph:
    """Distinct vectors, their links (-1 where there is none) and where searches start."""

    vectors: np.ndarray
    links: np.ndarray
    start: int

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes and squared distances of the best `beam` found for each query.

        Places that no node fills have node -1 and an infinite distance.
        """
        parts = [self._walk(queries[at : at + AT_ONCE], beam) for at in range(0, len(queries), AT_ONCE)]
        if not parts:
            return np.empty((0, beam), int), np.empty((0, beam))
        return np.concatenate([nodes for nodes, _ in parts]), np.concatenate([far for _, far in parts])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        rows = np.arange(n)
        nodes = np.full((n, beam), -1)
        far = np.full((n, beam), np.inf)
        nodes[:, 0] = self.start
        far[:, 0] = _gaps(self.vectors[self.start], queries)
        done = np.zeros((n, beam), bool)
        # The last place stands for "no link", which counts as met.
        met = np.zeros((n, len(self.vectors) + 1), bool)
        met[:, [self.start, -1]] = True
        while len(rows):
            # The nearest nodes not yet left, several at once, until a query has none.
            open_far = np.where(done[rows], np.inf, far[rows])
            step = min(STEPS, beam)
            best = np.argpartition(open_far, step - 1, 1)[:, :step]
            going = np.isfinite(np.take_along_axis(open_far, best, 1))
            some = going.any(1)
            rows, best, going = rows[some], best[some], going[some]
            own = rows[:, None]
            done[own, best] |= going
            new = np.where(going[:, :, None], self.links[nodes[own, best]], -1)
            for part in new.transpose(1, 0, 2):  # views, so a node that two of them link to stays in one
                part[met[own, part]] = -1
                met[own, part] = True
            new = new.reshape(len(rows), step * DEGREE)
            at, link = np.nonzero(new >= 0)
            gap = np.full(new.shape, np.inf)
            gap[at, link] = _gaps(self.vectors[new[at, link]], queries[rows[at]])
            every = np.concatenate([far[rows], gap], 1)
            order = np.argpartition(every, beam - 1, 1)[:, :beam]
            far[rows] = np.take_along_axis(every, order, 1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], new], 1), order, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(new.shape, bool)], 1), order, 1)
        order = np.argsort(far, 1, kind="stable")
        far = np.take_along_axis(far, order, 1)
        return np.where(np.isfinite(far), np.take_along_axis(nodes, order, 1), -1), far


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors in the last axis."""
    apart = a - b
    return np.einsum("...d,...d->...", apart, apart)


def _prune(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """DEGREE links for each vector of `own`, from its candidates `nodes` (-1 where there is none).

    The nearest candidate is kept, and those drop out that are closer to it,
    by the factor RELAX, than to the vector itself; then the next nearest.
    """
    # Seen from the vector itself, so that rounding stays small wherever it lies.
    apart = vectors[nodes] - vectors[own][:, None, :]
    size = np.einsum("nkd,nkd->nk", apart, apart)
    far = np.where((nodes == own[:, None]) | (nodes < 0), np.inf, size)
    links = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for k in range(DEGREE):
        best = far.argmin(1)
        some = np.isfinite(far[rows, best])
        if not some.any():
            break
        links[some, k] = nodes[rows, best][some]
        between = size + size[rows, best][:, None] - 2 * (apart @ apart[rows, best][:, :, None])[:, :, 0]
        far[(RELAX**2 * between <= far) | (nodes == nodes[rows, best][:, None])] = np.inf
    return links


def build_graph(vectors: np.ndarray, seed: int = 0) -> Graph:
    """Link distinct vectors, AT_ONCE of them in each step.

    The first vectors are linked while the graph is still mostly random, so
    all are linked a second time.
    """
    random = np.random.default_rng(seed)
    n = len(vectors)
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    graph = Graph(vectors, np.full((n, DEGREE), -1), start)
    if n > 1:  # links at random, which the steps replace
        first = random.integers(0, n, (n, DEGREE // 2))
        graph.links[:, : DEGREE // 2] = np.where(first == np.arange(n)[:, None], -1, first)
    for order in (random.permutation(n), random.permutation(n)):
        for at in range(0, n, AT_ONCE):
            own = order[at : at + AT_ONCE]
            nodes, _ = graph.search(vectors[own], BUILD_BEAM)
            graph.links[own] = _prune(vectors, own, np.concatenate([nodes, graph.links[own]], 1))
            _link_back(graph, own)
    return graph


def _link_back(graph: Graph, own: np.ndarray) -> None:
    """Let the neighbours of `own` link to it too, pruned where they have too many."""
    to, source = graph.links[own].ravel(), np.repeat(own, DEGREE)
    source, to = source[to >= 0], to[to >= 0]
    order = np.argsort(to, kind="stable")
    source, to = source[order], to[order]
    targets, first, count = np.unique(to, return_index=True, return_counts=True)
    new = np.full((len(targets), count.max(initial=0)), -1)
    new[np.repeat(np.arange(len(targets)), count), np.arange(len(to)) - np.repeat(first, count)] = source
    new[(new[:, :, None] == graph.links[targets][:, None, :]).any(2)] = -1
    every = np.concatenate([graph.links[targets], new], 1)
    linked = (every >= 0).sum(1)
    every = np.take_along_axis(every, np.argsort(every < 0, 1, kind="stable"), 1)
    fits = linked <= DEGREE
    graph.links[targets[fits]] = every[fits, :DEGREE]
    crowded = np.flatnonzero(~fits)
    crowded = crowded[np.argsort(linked[crowded], kind="stable")]  # so that rows of a part are about as wide
    for at in range(0, len(crowded), AT_ONCE):
        part = crowded[at : at + AT_ONCE]
        graph.links[targets[part]] = _prune(graph.vectors, targets[part], every[part, : linked[part].max()])


def usable(embedding: str) -> Column:
    """True for vectors that are not null, not zero and have finite numbers only."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, shards: int | None = None) -> DataFrame:
    """The `k` nearest other rows found for every row that `queries` selects.

    `vectors` has vec_id and embedding. Returns (query_id, rank, vec_id,
    score), nearest first by Euclidean distance, ties to the smaller id. Rows
    without a usable vector or an id take no part; nor do vectors of another
    length than a query's. Of rows with the same id and vector one counts.

    Shards grow with the square root of the number of rows up to SHARD_ROWS,
    unless `shards` sets their number. That bounds what a task holds and how
    far a search must see. Every query visits every shard, so the work grows
    with the number of queries times the number of shards.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    if shards is None:
        count = vectors.count()
        shards = max(1, round(count**0.5 / 10), -(-count // SHARD_ROWS))
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = rows.where(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "vec_id", "embedding")
    # A shard's vectors come first, then the queries, which pass through in batches.
    dealt = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "query", "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, indexes = None, [], {}
        for batch in batches:
            of, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(False)
            for value in np.unique(of):
                if value != shard:
                    shard, parts, indexes = value, [], {}
                stored = batch.filter(pa.array((of == value) & ~query))
                if len(stored):
                    parts.append(stored)
                asked = batch.filter(pa.array((of == value) & query))
                for size, ids, points in _by_length([asked] if len(asked) else []):
                    if not indexes:
                        indexes = {n: _Index(i, p) for n, i, p in _by_length(parts)}
                        parts = []
                    if size in indexes:
                        yield indexes[size].answer(ids, points, k)

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_length(parts: list[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, ids, vectors) for each length of vector in the batches."""
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, column = table["vec_id"].to_numpy(), table["embedding"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    for size in np.unique(lengths):
        own = column.filter(pa.array(lengths == size))
        yield int(size), ids[lengths == size], own.flatten().to_numpy().reshape(-1, size)


class _Index:
    """A shard's graph, with the ids that each of its vectors stands for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        distinct, node = np.unique(vectors, axis=0, return_inverse=True)
        self.order = np.lexsort((ids, node.ravel()))
        self.ids = ids[self.order]
        self.first = np.append(0, np.cumsum(np.bincount(node.ravel(), minlength=len(distinct))))
        self.graph = build_graph(distinct)

    def answer(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """Up to `k` rows for each query: (query_id, vec_id, score)."""
        nodes, _ = self.graph.search(queries, max(BEAM, 2 * k))
        out: list[tuple[int, int, float]] = []
        for query, vector, near in zip(query_ids.tolist(), queries, nodes):
            near, found = near[near >= 0], []
            gap = np.sqrt(((self.graph.vectors[near] - vector) ** 2).sum(1))
            order = np.argsort(gap, kind="stable")
            for node, score in zip(near[order], gap[order]):
                if len(found) >= k and score > found[k - 1][1]:
                    break
                # The smallest k + 1 ids suffice, as one may be the query's own.
                same = self.ids[self.first[node] : min(self.first[node] + k + 1, self.first[node + 1])]
                found += [(int(i), float(score)) for i in same if i != query]
                found.sort(key=lambda x: (x[1], x[0]))
            out += [(query, i, score) for i, score in found[:k]]
        query_id, vec_id, score = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())],
            ["query_id", "vec_id", "score"],
        )
