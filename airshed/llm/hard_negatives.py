"""Hard negatives by coordinate pruning over vectors sorted by length.

Vectors are cut into blocks of similar length, and a block into buckets. A
bucket holds one sorted list of values for each coordinate of its unit vectors.
A wanted inner product bounds the angle between anchor and vector, and so the
values that each coordinate may take. The lists whose bounds leave the fewest
vectors (the focus coordinates) are intersected; exact inner products decide
about the rest. Buckets whose longest vector cannot reach the wanted product
are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import written

#: Vectors in a block (one task meets one block and one group of anchors) and in a bucket.
BLOCK, BUCKET = 8192, 1024
#: Anchors that meet a block together.
ANCHORS = 2048
#: Coordinates whose lists are intersected.
FOCUS = 4

_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


class Bucket:
    """Vectors of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.units = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.lists = np.take_along_axis(self.units, self.order, axis=0)

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """All (anchor, vector, inner product) with a product of ``least`` or more."""
        lengths = np.maximum(np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)), 1e-300)
        # The longest vector needs the smallest angle; for negative products it is the shortest.
        span = np.where(least > 0, self.lengths.max(), self.lengths.min())
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(least / lengths / span, nan=-1.0)
        open_ = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(open_):
            return
        angle = np.arccos(np.clip(cosine[open_], -1, 1))[:, None]
        own = np.arccos(np.clip(anchors[open_] / lengths[open_, None], -1, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        first = np.stack([np.searchsorted(c, v, "left") for c, v in zip(self.lists.T, low.T)], axis=1)
        last = np.stack([np.searchsorted(c, v, "right") for c, v in zip(self.lists.T, high.T)], axis=1)
        few = (last - first).min(axis=1) * 2 < len(self.ids)
        exact = _exact(anchors, self.vectors)
        whole = open_[~few]
        if len(whole):  # the lists exclude too little to be worth intersecting
            scores = (anchors[whole].astype(exact) @ self.vectors.T.astype(exact)).astype(np.int64)
            row, at = np.nonzero(scores >= least[whole, None])
            yield whole[row], at, scores[row, at]
        for k in np.flatnonzero(few):
            focus = np.argsort((last - first)[k])[:FOCUS]
            at = self.order[first[k, focus[0]]:last[k, focus[0]], focus[0]]
            for f in focus[1:]:
                at = at[(self.units[at, f] >= low[k, f]) & (self.units[at, f] <= high[k, f])]
            scores = (self.vectors[at].astype(exact) @ anchors[open_[k]].astype(exact)).astype(np.int64)
            good = scores >= least[open_[k]]
            yield np.full(good.sum(), open_[k]), at[good], scores[good]


def _exact(left: np.ndarray, right: np.ndarray) -> type:
    """The faster number type whose inner products of these whole numbers are exact."""
    top = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return np.float64 if top < 2.0 ** 52 else np.int64


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.int64) for v in column]
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows])


def _first(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, group))
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k]


def _search(wanted: pd.DataFrame, block: pd.DataFrame, k: int, share: int | None) -> pd.DataFrame:
    """The best vectors of a block for each anchor, by the anchor's row in ``wanted``.

    Without ``share`` these are vectors of the anchor's label with a score of ``least`` or
    more. With it, each row of ``wanted`` has a positive's score; its vectors have another
    label and a score from ``share`` % of that up to the whole.
    """
    width = max(wanted["anchor"].map(len).max(), block["vector"].map(len).max()) // 8
    group, anchors = np.unique(wanted["anchor_id"], return_index=True)
    rows = wanted["anchor_id"].to_numpy()
    vectors, labels = _matrix(wanted["anchor"].iloc[anchors], width), wanted["own_label"].to_numpy()[anchors]
    by_anchor = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[by_anchor], group), np.searchsorted(rows[by_anchor], group, "right")
    top = wanted["score"].to_numpy()
    least = wanted["least"].to_numpy().astype(np.float64)
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    block = block.iloc[np.argsort(-block["length"].to_numpy(), kind="stable")]
    for low in range(0, len(block), BUCKET):
        part = block.iloc[low:low + BUCKET]
        bucket = Bucket(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width))
        need = np.minimum.reduceat(least[by_anchor], bounds[0])
        for anchor, at, scores in bucket.reaching(vectors, need):
            same = labels[anchor] == bucket.labels[at]
            good = (same if share is None else ~same) & (bucket.ids[at] != group[anchor])
            anchor, at, scores = anchor[good], at[good], scores[good]
            # One row for each positive of the anchor.
            times = (bounds[1] - bounds[0])[anchor]
            row = by_anchor[np.repeat(bounds[0][anchor] - (np.cumsum(times) - times), times)
                            + np.arange(times.sum())]
            at, scores = np.repeat(at, times), np.repeat(scores, times)
            if share is not None:
                fits = (share * top[row] <= 100 * scores) & (scores <= top[row])
                row, at, scores = row[fits], at[fits], scores[fits]
            found = tuple(np.concatenate(c) for c in zip(found, (row, bucket.ids[at], scores)))
        keep = _first(*found, k)
        found = tuple(c[keep] for c in found)
        # A full list raises what later vectors must reach.
        rank = np.arange(len(keep)) - np.searchsorted(found[0], found[0])
        full = rank == k - 1
        least[found[0][full]] = np.maximum(least[found[0][full]], found[2][full])
    return pd.DataFrame({"anchor_id": rows[found[0]], "positive_id": wanted["positive_id"].to_numpy()[found[0]],
                         "vec_id": found[1], "score": found[2]})


def _best(asked: DataFrame, blocks: DataFrame, sizes: tuple[int, int], k: int,
          share: int | None = None) -> DataFrame:
    """Let every group of anchors meet every block and keep the best ``k`` for each row."""
    groups, count = sizes

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in _FOUND.split(", ")})
        return _search(left, right, k, share)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = asked.withColumn("block", every(count)).groupBy("part", "block")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (spread.cogroup(blocks.withColumn("part", every(groups)).groupBy("part", "block"))
            .applyInPandas(meet, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its positives.

    ``vectors`` has vec_id, label and vector, an array of whole numbers; ``is_anchor``
    selects anchors among its rows. Scores are inner products, highest first, ties by
    smaller vec_id. An anchor's positives are its first ``positives`` other vectors of
    the same label. For each, the first ``negatives`` vectors of another label with a
    score between ``share`` % of the positive's and the whole of it are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    All vectors are searched, and the result is exact as long as 100 times a score fits
    64 bits. Rows with a null id, label, vector or component take no part; repeated
    rows count once; a shorter vector is taken to end in zeros. Extra columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.int64) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array([float(np.sqrt((r.astype(np.float64) ** 2).sum())) for r in rows])],
                ["vec_id", "label", "vector", "length"])

    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull()))
    marked = written(
        vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"),
                                     F.col("vector").cast("array<long>").alias("vector"))
        .distinct().mapInArrow(pack, "vec_id long, label long, vector binary, length double"), "labelled-vectors")
    blocks = max(1, -(-marked.count() // BLOCK))
    # Ranges of lengths hold equally many vectors; those of one common length divide by id.
    placed = written(marked.repartitionByRange(blocks, "length", "vec_id")
                     .withColumn("block", F.spark_partition_id()), "vector-blocks")
    blocks = (placed.agg(F.max("block")).first()[0] or 0) + 1
    anchors = placed.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"),
                                             F.col("vector").alias("anchor"))
    groups = max(1, -(-anchors.count() // ANCHORS))
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
    sizes = groups, blocks
    # The longest vectors give each anchor a first score that its positives must reach.
    start = anchors.withColumns({"positive_id": F.lit(0).cast("long"), "score": F.lit(0).cast("long"),
                                 "least": F.lit(float("-inf"))})
    if blocks > 1:
        last = placed.where(F.col("block") == blocks - 1).withColumn("block", F.lit(0))
        known = (_best(start, last, (groups, 1), positives).where(F.col("rank") == positives)
                 .select("anchor_id", F.col("score").cast("double").alias("reached")))
        start = (start.join(known, "anchor_id", "left")
                 .withColumn("least", F.coalesce("reached", "least")).drop("reached"))
    near = written(_best(start, placed, sizes, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), "score"), "positives")
    # A negative score has no share of itself below it, so such positives have no negatives.
    asked = (anchors.join(near.where("score >= 0"), "anchor_id")
             .withColumn("least", F.col("score") * (share / 100) - 1))
    return (_best(asked, placed, sizes, negatives, share)
            .join(near.withColumnRenamed("score", "positive_score"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
