"""Group vectors around centroids with exact integer arithmetic.

Which of two centroids is nearer is told by the side of their bisector that a
vector lies on: the sign of a linear form whose normal and threshold are
integers, worked out once a round for every pair. The winner of one test meets
the next centroid, so k - 1 tests leave the nearest of k. All sums are of
integers, so the result depends neither on the partitioning nor on retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import saved

#: Components are kept within this bound, so that squared distances over 64 dimensions fit 64 bits.
BOUND = 1 << 27
LARGEST = (1 << 63) - 1


def whole_vectors(vectors: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dimensions`` finite numbers, and floor(scale * x) of each of their components."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fitting = np.flatnonzero(lengths == dimensions)
    numbers = vectors.take(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(numbers).all(axis=1)
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * numbers[finite])
    return fitting[finite], np.clip(scaled, -BOUND, BOUND).astype(np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For centroids i and j a normal n and threshold t: x is nearer to j than to i exactly if n[i, j] @ x > t[i, j]."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid and the squared distance; of equally near ones the smaller number."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", normals[winner, rival], vectors) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner, ((vectors - centroids[winner]) ** 2).sum(axis=1)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` of moving them to their vectors' mean.

    Vectors with another number of components than ``dimensions``, or with one
    that is null or not finite, are left out. Components x become the integers
    floor(scale * x), those beyond 2**27 in size that bound. The first centroids
    are the vectors whose ids, after the seed and a colon, have the smallest
    SHA-256; equal ids go by their components, null ids come last. Means are
    rounded down. A centroid without vectors stays; with fewer than k vectors
    there are fewer centroids, and an empty table gives an empty result.
    Repeated rows are vectors of their own. Sums of distances beyond 64 bits
    are given as the largest number.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (the distances' sums over the cluster and over all), centroid_sha256 (of the
    centroid's components in decimal, joined by commas).
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    kind = source.schema["vec_id"].dataType.simpleString()

    def first_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = whole_vectors(batch.column(1), dimensions, scale)
            bounds = np.arange(0, numbers.size + 1, dimensions, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0).take(pa.array(rows)), "vector": pa.ListArray.from_arrays(bounds, numbers.ravel())})

    whole = source.mapInArrow(first_batches, f"vec_id {kind}, vector array<long>")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                _, numbers = whole_vectors(batch.column(1), dimensions, scale)
                of, _ = nearest(numbers, centroids)
                for c in np.unique(of):
                    own = numbers[of == c]
                    total[c] += [*own.sum(axis=0), len(own)]
            of, place = np.divmod(np.arange(total.size), dimensions + 1)
            yield pa.RecordBatch.from_pydict({"cluster": of, "place": place, "total": total.ravel()})

        # The decimal type keeps sums exact that outgrow 64 bits; only k * (dimensions + 1) of them reach the driver.
        rows = source.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
        totals = {(row["cluster"], row["place"]): int(row["total"]) for row in rows}
        out = centroids.copy()
        for c in range(len(centroids)):
            if count := totals.get((c, dimensions)):
                out[c] = [totals[c, place] // count for place in range(dimensions)]
        return out

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = whole_vectors(batch.column(1), dimensions, scale)
            if len(rows):
                of, distance = nearest(numbers, centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0).take(pa.array(rows)), "cluster": of.astype(np.int32), "distance": distance})

    assigned = saved(source.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in sums}
    inertia_of_all = min(sum(inertia.values()), LARGEST)
    described = spark.createDataFrame(
        [(c, min(inertia.get(c, 0), LARGEST), inertia_of_all, ",".join(map(str, centroid))) for c, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
