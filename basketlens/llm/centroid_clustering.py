"""K-means in whole numbers, finding the nearest centroid by the threshold algorithm.

For every dimension there is a list of the centroids sorted by their value. A vector
walks outward from its own value in all lists at once; centroids that it meets
are measured in full. The frontiers of all lists together are a lower bound for
centroids not met yet, so the walk ends once that bound strictly exceeds the best
full distance (a centroid at the same distance may still have a smaller number).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import write_and_reread

DIMENSIONS = 64
SCALE = 64
# Largest whole component whose squared distances surely fit into 64 bits.
MAX_COMPONENT = 1 << 27
# Vectors that walk together, which bounds memory at vectors x dimensions of a few arrays.
BLOCK = 4096


def whole_vectors(column: pa.Array) -> np.ndarray:
    """floor(SCALE * x) of all components, one row per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * SCALE)
    if len(whole) and np.abs(whole).max() > MAX_COMPONENT:
        raise ValueError(f"components beyond {MAX_COMPONENT // SCALE} have no exact 64-bit distances")
    return whole.astype(np.int64).reshape(-1, DIMENSIONS)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Lists are closed on both sides by a value that is never nearer than a centroid.
    far = np.int64(4 * MAX_COMPONENT)
    values = np.vstack([np.full(dims, -far), np.take_along_axis(centroids, order, axis=0), np.full(dims, far)])
    names = np.vstack([np.full(dims, k), order, np.full(dims, k)])
    columns = np.arange(dims)

    best = np.full(len(vectors), k)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    seen = np.zeros((len(vectors), k + 1), bool)
    seen[:, k] = True
    high = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in columns], axis=1)
    low = high - 1
    walking = np.arange(len(vectors))
    while len(walking):
        x, lo, hi = vectors[walking], low[walking], high[walking]
        down, up = x - values[lo, columns], values[hi, columns] - x
        go_down = down <= up
        met = np.where(go_down, names[lo, columns], names[hi, columns])
        low[walking], high[walking] = np.maximum(lo - go_down, 0), np.minimum(hi + ~go_down, k + 1)
        new = np.zeros((len(walking), k + 1), bool)
        np.put_along_axis(new, met, True, axis=1)
        new &= ~seen[walking]
        seen[walking] |= new
        rows, found = np.nonzero(new)
        full = np.full((len(walking), k), np.iinfo(np.int64).max)
        full[rows, found] = ((x[rows] - centroids[found]) ** 2).sum(axis=1)
        first = full.argmin(axis=1)  # of equally near ones the smallest number
        near = full[np.arange(len(walking)), first]
        closer = (near < distance[walking]) | ((near == distance[walking]) & (first < best[walking]))
        best[walking[closer]], distance[walking[closer]] = first[closer], near[closer]
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        walking = walking[(frontier <= distance[walking]) & ~seen[walking].all(axis=1)]
    return best, distance


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has all components, none null or non-finite."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return table.where((F.size(x) == DIMENSIONS) & finite).select(F.col(id_col).alias("id"), x.alias("vector"))


def first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes; fewer where there are fewer vectors."""
    by_hash = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256).asc_nulls_last()
    rows = vectors.orderBy(by_hash, "vector").limit(k).collect()
    return whole_vectors(pa.array([r.vector for r in rows], pa.list_(pa.float64())))


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every vector."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                cluster, distance = nearest(whole_vectors(part.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"]
                )

    return vectors.mapInArrow(walk, f"id {id_type}, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it; empty ones stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                whole = whole_vectors(batch.slice(at, BLOCK).column("vector"))
                cluster, _ = nearest(whole, centroids)
                np.add.at(total, cluster, whole)
                count += np.bincount(cluster, minlength=len(centroids))
        for number in np.flatnonzero(count):
            yield pa.RecordBatch.from_pylist(
                [{"cluster": int(number), "n": int(count[number]), "at": d, "total": int(t)} for d, t in enumerate(total[number])],
                pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("at", pa.int32()), ("total", pa.int64())]),
            )

    # One number per centroid and dimension comes back, whatever the number of vectors. Decimals can't overflow.
    partial = vectors.mapInArrow(sums, "cluster int, n long, at int, total long")
    moved = centroids.copy()
    for r in partial.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[r.cluster, r["at"]] = int(r.total) // r.n
    return moved


def cluster_vectors(table: DataFrame, k: int = 16, rounds: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster the rows that have a usable vector; one row per such row.

    Returns the id, ``cluster``, ``distance`` (squared, in whole steps of 1/SCALE),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all rows) and ``centroid_sha256`` (of the final centroid's components, joined by
    commas). Rows whose vector is null, has another length, or holds null, NaN or
    infinity are left out; an empty table gives an empty result. Repeated rows count
    and return each time. Null ids come last in the choice of the first centroids, and
    equal ids in the order of their vectors. Other columns are ignored. Every round
    reads the table again; only k x dimensions numbers pass through the driver.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    centroids = first_centroids(vectors, k)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    # Without centroids there are no vectors either.
    assigned = write_and_reread(assign(vectors, centroids), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(r.cluster_inertia for r in sums)
    summary = table.sparkSession.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, digests[r.cluster]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
