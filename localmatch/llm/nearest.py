"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf it descends to. A query walks the tree best bin first: a priority queue
always opens the node whose centre is nearest, so leaves come in the order in
which they are worth a visit. How many leaves to visit is not guessed: for a
bounded set of calibration queries the true neighbours are found by brute
force, and visits are widened until the wanted share of them is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
LEAF_ROWS = 64
BRANCHES = 8
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


@dataclass
class Tree:
    """Nodes as arrays; ``children[i]`` is empty for a leaf, ``leaf[i]`` its number."""

    centers: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    @property
    def leaves(self) -> int:
        return int((self.leaf >= 0).sum())

    @classmethod
    def fit(cls, x: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 7) -> Tree:
        rng = np.random.default_rng(seed)
        centers, children = [x.mean(axis=0) if len(x) else np.zeros(x.shape[1])], [np.zeros(0, int)]
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= leaf_rows:
                continue
            found, group = _k_means(x[rows], min(BRANCHES, -(-len(rows) // leaf_rows)), rng)
            if len(found) < 2:  # equal vectors can't be split
                continue
            children[node] = np.arange(len(centers), len(centers) + len(found))
            for k, center in enumerate(found):
                todo.append((len(centers), rows[group == k]))
                centers.append(center)
                children.append(np.zeros(0, int))
        is_leaf = np.array([not len(c) for c in children])
        return cls(np.array(centers), children, np.where(is_leaf, np.cumsum(is_leaf) - 1, -1))

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector: always down to the nearest child."""
        out = np.zeros(len(x), dtype=np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not len(below):
                out[rows] = self.leaf[node]
                continue
            nearest = _squares(x[rows], self.centers[below]).argmin(axis=1)
            todo += [(int(c), rows[nearest == k]) for k, c in enumerate(below) if (nearest == k).any()]
        return out

    def leaves_by_worth(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not len(below):
                yield int(self.leaf[node])
                continue
            away = _squares(query[None], self.centers[below])[0]
            for distance, child in zip(away.tolist(), below.tolist(), strict=True):
                heapq.heappush(queue, (distance, child))


def _squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers * centers).sum(axis=1)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8):
    centers = np.unique(x[rng.choice(len(x), size=k, replace=False)], axis=0)
    for _ in range(rounds):
        group = _squares(x, centers).argmin(axis=1)
        used = np.unique(group)
        centers = np.array([x[group == g].mean(axis=0) for g in used])
    group = _squares(x, centers).argmin(axis=1)
    used, group = np.unique(group, return_inverse=True)
    return centers[used], group


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _nearest(ids: np.ndarray, x: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """Ids and exact distances of the ``k`` nearest other rows, ties to smaller ids."""
    away = x - query
    distance = np.sqrt((away * away).sum(axis=1))
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[distance[rows] <= np.partition(distance[rows], k - 1)[k - 1]]
    rows = rows[np.lexsort((ids[rows], distance[rows]))][:k]
    return ids[rows], distance[rows]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows that can be compared, as doubles.

    Left out are null ids and vectors, zero vectors, vectors with a null or
    non-finite component, and those of another length than most.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).dropna()
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.filter(
        (F.size("vector") == (length["n"] if length else 0))
        & ~bad
        & F.exists("vector", lambda v: v != 0)
    )


def _filed(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.file(_matrix(batch.column("vector")))
                yield batch.append_column("leaf", pa.array(leaf))

    return run


def _brute_force(ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, leaf = np.asarray(batch.column("id")), np.asarray(batch.column("leaf"))
            rows, first = np.unique(rows, return_index=True)
            x, leaf = _matrix(batch.column("vector"))[first], leaf[first]
            for query_id, query in zip(ids.tolist(), queries, strict=True):
                near, distance = _nearest(rows, x, query_id, query, k)
                yield pa.record_batch(
                    {
                        "query_id": np.full(len(near), query_id),
                        "vec_id": near,
                        "score": distance,
                        "leaf": leaf[np.searchsorted(rows, near)],
                    }
                )

    return run


def _visits(tree: Tree, sizes: dict[int, int], visits: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            vectors = _matrix(batch.column("vector")) if batch.num_rows else []
            for i, query in enumerate(vectors):
                seen = 0
                for visited, leaf in enumerate(tree.leaves_by_worth(query)):
                    if visited >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    rows.append(i)
                    leaves.append(leaf)
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield chosen.append_column("leaf", pa.array(leaves, pa.int64()))

    return run


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            ids, first = np.unique(np.asarray(vectors.column("id")), return_index=True)
            x = _matrix(vectors.column("vector").combine_chunks())[first]
            asked = _matrix(queries.column("vector").combine_chunks())
            for query_id, query in zip(queries.column("id").to_pylist(), asked, strict=True):
                near, distance = _nearest(ids, x, query_id, query, k)
                found.append((np.full(len(near), query_id), near, distance))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.table(
            {
                "query_id": pa.array(columns[0], pa.int64()),
                "vec_id": pa.array(columns[1], pa.int64()),
                "score": pa.array(columns[2], pa.float64()),
            }
        )

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class NearestIndex:
    """All usable vectors of a table, filed under the leaves of a tree."""

    def __init__(self, df: DataFrame, id_col: str, vector_col: str, sample_rows: int = SAMPLE_ROWS):
        spark = df.sparkSession
        ship_package(spark)
        rows = usable_vectors(df, id_col, vector_col)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
        x = _matrix(sample.column("vector").combine_chunks()) if sample.num_rows else np.zeros((0, 1))
        self.tree = Tree.fit(x)
        self.vectors = write_table(
            rows.mapInArrow(_filed(self.tree), "id long, vector array<double>, leaf long"),
            new_run_dir(spark, "vector-leaves"),
        )
        # No more rows than the tree has leaves, which the sample bounds.
        self.sizes = {r["leaf"]: r["count"] for r in self.vectors.groupBy("leaf").count().collect()}

    def calibrate(self, queries: DataFrame, k: int, recall: float) -> int:
        """Leaf visits at which calibration queries find ``recall`` of their true neighbours."""
        chosen = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
        if not chosen.num_rows:
            return 1
        ids = np.asarray(chosen.column("id"))
        asked = _matrix(chosen.column("vector").combine_chunks())
        near = self.vectors.mapInArrow(
            _brute_force(ids, asked, k), "query_id long, vec_id long, score double, leaf long"
        )
        wanted: dict[int, list[int]] = {}
        for row in _ranked(near, k).collect():  # k rows for each calibration query
            wanted.setdefault(row["query_id"], []).append(row["leaf"])
        needed = []
        for query_id, query in zip(ids.tolist(), asked, strict=True):
            turn = {leaf: i + 1 for i, leaf in enumerate(self.tree.leaves_by_worth(query))}
            needed += [turn[leaf] for leaf in wanted.get(query_id, [])]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1

    def search(self, queries: DataFrame, k: int = 10, recall: float = 0.96) -> DataFrame:
        """The ``k`` nearest found for each query (id, vector), all if there are fewer.

        Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
        in double precision. A query is no neighbour of its own; ties go to the
        smaller id. Rows that repeat an id count once.
        """
        queries = queries.dropDuplicates(["id"])
        visits = self.calibrate(queries, k, recall)
        visiting = write_table(
            queries.mapInArrow(
                _visits(self.tree, self.sizes, visits, k), "id long, vector array<double>, leaf long"
            ),
            new_run_dir(queries.sparkSession, "leaf-visits"),
        )
        # A full leaf is cut into blocks, and so are the queries that visit it.
        blocks = visiting.groupBy("leaf").agg(F.ceil(F.count("id") / BLOCK_QUERIES).alias("asked"))
        sizes = self.vectors.groupBy("leaf").agg(F.ceil(F.count("id") / BLOCK_VECTORS).alias("held"))
        blocks = F.broadcast(blocks.join(sizes, "leaf"))  # one row for each leaf
        part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("long") - 1))
        vectors = self.vectors.join(blocks, "leaf").select(
            "leaf", "id", "vector", part("held").alias("v"), every("asked").alias("q")
        )
        asked = visiting.join(blocks, "leaf").select(
            "leaf", "id", "vector", every("held").alias("v"), part("asked").alias("q")
        )
        keys = ["leaf", "v", "q"]
        found = vectors.groupBy(*keys).cogroup(asked.groupBy(*keys))
        found = found.applyInArrow(_search(k), "query_id long, vec_id long, score double")
        found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
