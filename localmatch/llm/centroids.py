"""Clustering vectors around centroids, in exact integer arithmetic.

A vector's nearest centroid is found with the threshold algorithm. For every
dimension the centroids are listed in the order of their value there. A
vector walks all lists outward from its own values, one centroid a step, and
measures each centroid that it meets for the first time. What it has not met
is, in every dimension, at least as far away as the step just taken, so the sum
of these squared gaps bounds all unmet centroids from below. Once that sum
exceeds the best distance, the walk ends.

Every pass reads the vectors once and shuffles only one partial sum for each
task, cluster and dimension, so a cluster may hold any share of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

BLOCK_ROWS = 2048
LARGEST_CELL = 1 << 27  # 64 squared differences of such numbers fit in a long
_FAR = np.int64(1 << 30)


@dataclass(frozen=True)
class Clusters:
    """Assigned vectors (``id``, ``cluster`` int, ``distance`` long) and final centroids."""

    assigned: DataFrame
    centroids: np.ndarray


def nearest_centroids(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of every row; ties to the smaller number."""
    count, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # A border on both sides of every list, too far away to be walked to.
    values = np.full((count + 2, dims), _FAR)
    values[0] = -_FAR
    values[1:-1] = np.take_along_axis(centroids, order, axis=0)
    column = np.arange(dims)
    above = np.stack([np.searchsorted(values[:, d], cells[:, d]) for d in column], axis=1)
    below = above - 1
    best = np.full(len(cells), np.iinfo(np.int64).max)
    number = np.zeros(len(cells), dtype=np.int64)
    met = np.zeros((len(cells), count), dtype=bool)
    rows = np.arange(len(cells))
    while len(rows):
        x = cells[rows]
        down, up = x - values[below, column], values[above, column] - x
        upward = up < down
        gap = np.where(upward, up, down)
        reached = order[np.where(upward, above, below) - 1, column]
        above += upward
        below -= ~upward
        new = np.zeros((len(rows), count), dtype=bool)
        new[np.arange(len(rows))[:, None], reached] = True
        new &= ~met[rows]
        met[rows] |= new
        place, centroid = np.nonzero(new)
        if len(place):
            distance = ((x[place] - centroids[centroid]) ** 2).sum(axis=1)
            found = np.full((len(rows), count), np.iinfo(np.int64).max)
            found[place, centroid] = distance
            nearest = found.argmin(axis=1)
            distance = found[np.arange(len(rows)), nearest]
            old, old_number = best[rows], number[rows]
            better = (distance < old) | ((distance == old) & (nearest < old_number))
            best[rows] = np.where(better, distance, old)
            number[rows] = np.where(better, nearest, old_number)
        going = ((gap * gap).sum(axis=1) <= best[rows]) & ~met[rows].all(axis=1)
        rows, above, below = rows[going], above[going], below[going]
    return number, best


def _blocks(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            values = np.asarray(rows.column("vector").flatten(), dtype=np.float64)
            cells = np.floor(scale * values).astype(np.int64).reshape(len(rows), -1)
            yield rows.column("id"), cells


def _cluster_sums(centroids: np.ndarray, scale: float):
    """One row for each cluster of a task: its vectors and their sum."""

    def run(batches):
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for _, cells in _blocks(batches, scale):
            number, _ = nearest_centroids(cells, centroids)
            count += np.bincount(number, minlength=len(centroids))
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            total[present] += np.add.reduceat(cells[order], first, axis=0)
        used = np.flatnonzero(count)
        yield pa.record_batch(
            {
                "cluster": used.astype(np.int32),
                "n": count[used],
                "total": pa.array(list(total[used]), pa.list_(pa.int64())),
            }
        )

    return run


def _assign(centroids: np.ndarray, scale: float):
    def run(batches):
        for ids, cells in _blocks(batches, scale):
            number, distance = nearest_centroids(cells, centroids)
            yield pa.record_batch(
                {"id": ids, "cluster": number.astype(np.int32), "distance": distance}
            )

    return run


def _usable(vector: Column, dims: int, scale: float) -> Column:
    limit = F.lit(LARGEST_CELL / scale)
    # NaN counts as larger than any number.
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    return (F.size(vector) == dims) & good


def cluster_vectors(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    dims: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: float = 64.0,
    seed: int = 1,
) -> Clusters:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds.

    Each component x counts as the integer floor(scale * x). The first centroids
    are the vectors whose seeded id has the smallest SHA-256 digests. A round
    assigns all vectors and moves every non-empty centroid to the floor of their
    mean. All vectors are assigned once more at the end.

    Vectors that are null, have another length, or hold a null, non-finite or
    huge component (2**27 / scale and more, whose distances no long could hold)
    are left out. Rows that repeat an id each count; a row without an id is
    assigned but never starts as a centroid. Fewer vectors than ``clusters`` all
    become centroids; no vectors give an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    used = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    ).filter(_usable(F.col("vector"), dims, scale))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = used.filter("id is not null").orderBy(digest, "vector").limit(clusters).collect()
    values = np.array([row["vector"] for row in first], dtype=np.float64).reshape(-1, dims)
    centroids = np.floor(scale * values).astype(np.int64)
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return Clusters(spark.createDataFrame([], schema), centroids)
    for _ in range(rounds):
        sums = used.mapInArrow(
            _cluster_sums(centroids, scale), "cluster int, n long, total array<long>"
        )
        sums = sums.select("cluster", "n", F.posexplode("total").alias("dim", "cell"))
        sums = sums.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("cell").alias("cell"))
        moved = centroids.copy()
        for row in sums.collect():  # clusters times dimensions, however many vectors
            moved[row["cluster"], row["dim"]] = row["cell"] // row["n"]
        centroids = moved
    assigned = used.mapInArrow(_assign(centroids, scale), schema)
    return Clusters(write_table(assigned, new_run_dir(spark, "clusters")), centroids)


def describe_clusters(found: Clusters) -> DataFrame:
    """Every assigned vector with the inertia of its cluster and of all, and its centroid's digest."""
    spark = found.assigned.sparkSession
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()
    total = sum(row["n"] for row in inertia)
    texts = [",".join(map(str, centroid)) for centroid in found.centroids.tolist()]
    described = spark.createDataFrame(
        [
            (row["cluster"], row["n"], total, hashlib.sha256(texts[row["cluster"]].encode()).hexdigest())
            for row in inertia
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.assigned.join(F.broadcast(described), "cluster")
