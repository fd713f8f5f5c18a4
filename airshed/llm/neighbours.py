"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along several
Hilbert curves. Each curve is cut into ranges of about equally many vectors;
a query meets the vectors of its own range and of the ranges beside it, and
the finds of all curves merge by their exact cosine. How many ranges lie in a
query's window is fitted to a wanted recall on a bounded sample of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import written

#: Curves, projected dimensions and bits of each: keys have 60 bits.
CURVES, DIMENSIONS, BITS = 4, 6, 10
#: Vectors from which the projections and range bounds are fitted.
SAMPLE = 20_000
#: Queries on which the window is fitted.
TRIAL_QUERIES = 200


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (n x dimensions)."""
    axes = [column.copy() for column in cells.astype(np.uint64).T]
    one = np.uint64(1)
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # undo the turns of each level
        low = np.uint64(bit - 1)
        for axis in range(len(axes)):
            on = (axes[axis] & np.uint64(bit)) != 0
            swap = np.where(on, np.uint64(0), (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(on, low, swap)
            axes[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(axes)):  # Gray code
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    bit = top
    while bit > 1:
        turn ^= np.where((axes[-1] & np.uint64(bit)) != 0, np.uint64(bit - 1), np.uint64(0))
        bit >>= 1
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << one | ((axis ^ turn) >> np.uint64(level)) & one
    return keys.astype(np.int64)


class Curves:
    """Projections, shifts and range bounds, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, ranges: int, seed: int = 17) -> None:
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.turns = rng.normal(size=(CURVES, width, DIMENSIONS)) / np.sqrt(width)
        flat = np.einsum("nw,cwd->cnd", sample, self.turns)
        self.low = flat.min(axis=1)
        # The shift leaves up to half of the extent free on the low side.
        self.scale = np.maximum(flat.max(axis=1) - self.low, 1e-12) * 1.5
        self.shift = rng.uniform(0, 1 / 3, size=self.low.shape)
        self.bounds = np.zeros((CURVES, 0), dtype=np.int64)
        keys = self.keys(sample)
        self.bounds = np.quantile(keys, np.arange(1, ranges) / ranges, axis=1,
                                  method="nearest").T.astype(np.int64)
        self.ranges = ranges

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        flat = np.einsum("nw,cwd->cnd", vectors, self.turns)
        cells = ((flat - self.low[:, None]) / self.scale[:, None] + self.shift[:, None]) * (1 << BITS)
        cells = np.clip(cells, 0, (1 << BITS) - 1).astype(np.uint64)
        return np.stack([hilbert_keys(c, BITS) for c in cells])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector on each curve (curves x vectors)."""
        return np.stack([np.searchsorted(b, k, "right") for b, k in zip(self.bounds, self.keys(vectors))])


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    raw = column.to_pylist() if isinstance(column, (pa.Array, pa.ChunkedArray)) else list(column)
    return np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _nearest(ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query: query ids, vector ids, cosines."""
    found = []
    units = _unit(vectors)
    for low in range(0, len(ids), 256):
        rough = _unit(queries[low:low + 256]) @ units.T
        rough[ids[low:low + 256, None] == vec_ids[None, :]] = -np.inf
        least = np.partition(rough, -min(k, rough.shape[1]), axis=1)[:, -min(k, rough.shape[1])]
        row, at = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
        a, b = queries[low + row], vectors[at]
        exact = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
        order = np.lexsort((vec_ids[at], -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < k
        found.append((ids[low + row[keep]], vec_ids[at[keep]], exact[keep]))
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(empty, *found))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) with a direction; the vector as the bytes of its doubles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(v, dtype=np.float64).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                             ["vec_id", "vector"])
    ok = (F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return vectors.where(ok).mapInArrow(pack, "vec_id long, vector binary")


def _window(base: DataFrame, queries: DataFrame, curves: Curves, k: int, recall: float) -> int:
    """Ranges to each side of a query that hold ``recall`` of its true neighbours.

    A bounded number of queries meets all vectors, block by block, and each
    true neighbour's distance is read on the curve where it lies closest.
    """
    trial = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).toArrow()
    if not trial.num_rows:
        return 0
    ids, wanted = trial["vec_id"].to_numpy(), _matrix(trial["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, vec_ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
                q, v, score = _nearest(ids, wanted, vec_ids, vectors, k)
                order = np.argsort(vec_ids, kind="stable")
                at = order[np.searchsorted(vec_ids, v, sorter=order)]
                own = np.argsort(ids, kind="stable")
                mine = curves.places(_unit(wanted[own[np.searchsorted(ids, q, sorter=own)]]))
                away = np.abs(mine - curves.places(_unit(vectors[at]))).min(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(v), pa.array(score),
                                                  pa.array(away)], ["q", "v", "score", "away"])
    best = Window.partitionBy("q").orderBy(F.desc("score"), "v")
    away = (base.mapInArrow(scan, "q long, v long, score double, away long").dropDuplicates(["q", "v"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("away").toArrow()["away"].to_numpy())
    return int(np.quantile(away, recall, method="higher")) if len(away) else 0


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, *, recall: float = 0.95,
                       range_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and vector (an array of numbers, all of one length).
    A query never finds its own id; ties go to the smaller id. Vectors that are
    null, all zero, or hold null or non-finite numbers take no part. Of equal
    vectors only the first ``k`` + 1 ids are candidates, as no others can be
    among the nearest; so a common vector costs no more than others. If the
    fitted windows of all curves would hold as much as one whole curve, as
    happens when vectors have no clusters, that one is searched whole.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    base = written(_usable(vectors).distinct().withColumn("_copy", F.row_number().over(copies))
                   .where(F.col("_copy") <= k + 1).select("vec_id", "vector"), "vectors")
    asked = written(_usable(queries).distinct(), "vector-queries")
    spark, rows = vectors.sparkSession, base.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    curves = Curves(_unit(_matrix(sample["vector"])), max(1, -(-rows // range_rows)))
    beside = _window(base, asked, curves, k, recall)
    used = CURVES if CURVES * (2 * beside + 1) < curves.ranges else 1
    beside = beside if used > 1 else curves.ranges

    def spread(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                places = curves.places(_unit(_matrix(batch.column(1))))
                for curve in range(used):
                    low = np.maximum(places[curve] - width, 0)
                    high = np.minimum(places[curve] + width, curves.ranges - 1)
                    for step in range(int((high - low).max()) + 1):
                        on = np.flatnonzero(low + step <= high)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(on), curve)), pa.array((low + step)[on]),
                             *[c.take(pa.array(on)) for c in batch.columns]],
                            ["curve", "range", "vec_id", "vector"])
        return run

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        q, v, score = (_nearest(left["vec_id"].to_numpy(), _matrix(left["vector"]),
                                right["vec_id"].to_numpy(), _matrix(right["vector"]), k)
                       if len(left) and len(right) else ([], [], []))
        return pd.DataFrame({"query_id": q, "vec_id": v, "score": score})

    placed = "curve long, range long, vec_id long, vector binary"
    found = (asked.mapInArrow(spread(beside), placed).groupBy("curve", "range")
             .cogroup(base.mapInArrow(spread(0), placed).groupBy("curve", "range"))
             .applyInPandas(meet, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
