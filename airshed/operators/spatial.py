"""Exact nearest-neighbour matching by Manhattan distance in degrees.

A station is matched to the ZIP centroid(s) at the smallest distance
``|lat1 - lat2| + |lng1 - lng2|``; every tie is kept. Instead of pairing every
point with every target and ranking the product, the targets are put into a tree
of cells that split until few targets remain, so cells are small in a dense city
and large elsewhere:

1. Every point starts at the root and steps down level by level (an equi-join on
   the cell), knowing the least and the greatest distance to each cell's targets.
2. A cell holds at least one target, so its greatest distance is a bound: cells
   that lie wholly beyond it are dropped. For ``k`` distances the bound is taken
   over ``k`` cells whose distance ranges do not overlap.
3. The targets of the few last cells are ranked.

The result is identical to ranking the full product, and a point meets a bounded
number of targets however uneven their density is. All steps group by point, so
the points are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import manhattan_distance
from airshed.session import written

#: Targets up to which a cell is not split.
LEAF = 32
# Levels of the tree; each splits a cell into 4 x 4.
_LEVELS = 10
_SIDE = 4 ** _LEVELS
#: Cells up to which the tree is sent to every executor (under 100 bytes each).
BROADCAST_CELLS = 500_000


def valid_point(lat: Column, lng: Column) -> Column:
    """Both coordinates present and not NaN."""
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def _cell(level: Column) -> Column:
    """The cell of a target at a level; a parent's number follows from its child's place."""
    shift = (4 ** (_LEVELS - level)).cast("long")
    return ((level * _SIDE + F.floor(F.col("_i") / shift)) * _SIDE + F.floor(F.col("_j") / shift)).cast("long")


def _splits(n: Column, low_lat: Column, high_lat: Column, low_lng: Column, high_lng: Column, leaf: int) -> Column:
    return (n > leaf) & ((low_lat < high_lat) | (low_lng < high_lng))


def _cell_tree(targets: DataFrame, leaf: int) -> tuple[DataFrame, DataFrame]:
    """The tree's cells with the bounds of their targets, and the targets with their last cell."""
    low = targets.agg(F.min("_tlat").alias("lat"), F.min("_tlng").alias("lng"),
                      F.greatest(F.max("_tlat") - F.min("_tlat"), F.max("_tlng") - F.min("_tlng"),
                                 F.lit(1e-9)).alias("span")).first()

    def place(at: str, start: float | None) -> Column:
        return F.least(F.floor((F.col(at) - F.lit(start or 0.0)) / F.lit(low["span"] or 1.0) * _SIDE),
                       F.lit(_SIDE - 1))
    level = F.col("level")
    paths = (targets.withColumns({"_i": place("_tlat", low["lat"]), "_j": place("_tlng", low["lng"])})
             .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
             .withColumns({"cell": _cell(level), "parent": F.when(level > 0, _cell(level - 1))}).drop("_i", "_j"))
    bounds = ["low_lat", "high_lat", "low_lng", "high_lng"]
    cells = paths.groupBy("level", "parent", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.min("_tlat").alias("low_lat"), F.max("_tlat").alias("high_lat"),
        F.min("_tlng").alias("low_lng"), F.max("_tlng").alias("high_lng"))
    family = Window.partitionBy("parent")
    whole = [F.sum("n").over(family), *[(F.min if b.startswith("low") else F.max)(b).over(family) for b in bounds]]
    tree = written(
        cells.withColumn("_kept", (level == 0) | _splits(*whole, leaf)).where("_kept").drop("_kept")
        .withColumn("last", (level == _LEVELS) | ~_splits(*[F.col(c) for c in ["n", *bounds]], leaf)), "cell-tree")
    members = paths.drop("level", "parent").join(tree.where("last").select("cell"), "cell")
    return tree, members


def _rank_candidates(cand: DataFrame, keys: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*keys)
    return (cand
            .withColumn("rank", F.dense_rank().over(w.orderBy("distance")))
            .where(F.col("rank") <= k))


def _sides(points: DataFrame, targets: DataFrame, point_cols: Sequence[str], target_cols: Sequence[str],
           target_keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The usable points, and the usable targets at ``_tlat``, ``_tlng``."""
    tlat, tlng = target_cols
    return (points.select(*point_cols).where(valid_point(*[F.col(c) for c in point_cols])),
            targets.select(*target_keys, F.col(tlat).alias("_tlat"), F.col(tlng).alias("_tlng"))
            .where(valid_point(F.col("_tlat"), F.col("_tlng"))))


def candidates(points: DataFrame, targets: DataFrame, point_cols: Sequence[str], k: int, leaf: int) -> DataFrame:
    """Each point with the targets of all cells that may hold one of its ``k`` nearest."""
    lat, lng = (F.col(c) for c in point_cols)
    tree, members = _cell_tree(targets, leaf)
    size = tree.agg(F.max("level").alias("depth"), F.count(F.lit(1)).alias("cells")).first()
    children = tree.where("level > 0").select(
        F.col("parent").alias("cell"), F.col("cell").alias("child"), "low_lat", "high_lat", "low_lng", "high_lng")
    if size["cells"] <= BROADCAST_CELLS:
        children = F.broadcast(children)
    least = (F.greatest(F.col("low_lat") - lat, lat - F.col("high_lat"), F.lit(0.0))
             + F.greatest(F.col("low_lng") - lng, lng - F.col("high_lng"), F.lit(0.0)))
    most = (F.greatest(F.abs(lat - F.col("low_lat")), F.abs(lat - F.col("high_lat")))
            + F.greatest(F.abs(lng - F.col("low_lng")), F.abs(lng - F.col("high_lng"))))
    point = Window.partitionBy(*point_cols)
    # The root's number is 0; it is the last cell where the targets are few.
    at = points.withColumns({"cell": F.lit(0).cast("long"), "least": F.lit(0.0), "most": F.lit(float("inf"))})
    for _ in range(size["depth"] or 0):
        at = at.join(children, "cell", "left").select(
            *point_cols, F.coalesce("child", "cell").alias("cell"),
            F.coalesce(least, "least").alias("least"), F.coalesce(most, "most").alias("most"))
        at = at.withColumn("bound", F.min("most").over(point))
        for _ in range(k - 1):
            at = at.withColumn("bound", F.min(F.when(F.col("least") > F.col("bound"), F.col("most"))).over(point))
        at = at.where(F.col("bound").isNull() | (F.col("least") <= F.col("bound"))).drop("bound")
    return at.select(*point_cols, "cell").join(members, "cell").drop("cell")


def nearest_targets(points: DataFrame, targets: DataFrame, *,
                    point_cols: Sequence[str] = ("latitude", "longitude"),
                    target_cols: Sequence[str] = ("lat", "lng"),
                    target_keys: Sequence[str] = ("zip",),
                    k: int = 1, leaf: int = LEAF) -> DataFrame:
    """For each point, the targets in its ``k`` smallest distinct distances.

    ``points`` holds distinct positions in ``point_cols``; ``targets`` holds
    positions in ``target_cols`` plus the ``target_keys`` to report. Rows
    with a null or NaN coordinate are ignored on both sides. The output has
    the point columns, the target keys, ``distance`` and ``rank`` (dense,
    1..k, equal distances share a rank).

    Cells of the search tree with more than ``leaf`` targets are split; any
    value gives the same result. The tree is built and stored when called.
    """
    pts, tgt = _sides(points, targets, point_cols, target_cols, target_keys)
    # A key may be called as a point column is, so keys travel in a struct.
    tgt = written(tgt.select(F.struct(*target_keys).alias("_keys"), "_tlat", "_tlng"), "targets")
    dist = manhattan_distance(*[F.col(c) for c in point_cols], F.col("_tlat"), F.col("_tlng"))
    near = candidates(pts, tgt, point_cols, k, leaf).withColumn("distance", dist)
    return _rank_candidates(near, list(point_cols), k).select(*point_cols, "_keys.*", "distance", "rank")


def nearest_targets_exhaustive(points: DataFrame, targets: DataFrame, *,
                               point_cols: Sequence[str] = ("latitude", "longitude"),
                               target_cols: Sequence[str] = ("lat", "lng"),
                               target_keys: Sequence[str] = ("zip",),
                               k: int = 1) -> DataFrame:
    """The same result as :func:`nearest_targets` by ranking every pair.

    Costs points x targets; kept as the reference form for small inputs.
    """
    pts, tgt = _sides(points, targets, point_cols, target_cols, target_keys)
    dist = manhattan_distance(*[F.col(c) for c in point_cols], F.col("_tlat"), F.col("_tlng"))
    return (_rank_candidates(pts.crossJoin(tgt).withColumn("distance", dist), list(point_cols), k)
            .select(*point_cols, *target_keys, "distance", "rank"))
