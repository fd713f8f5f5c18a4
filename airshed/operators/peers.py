"""ZIPs of other states whose weekly levels ran most alike.

Every pair of ZIPs is compared. ZIPs are dealt into blocks of bounded size and each
task compares two blocks with numpy, keeping for each ZIP only its nearest peers of
that block; Spark merges these short lists. No task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.time import utc_year

#: ZIPs of a block, about.
BLOCK = 1000
#: Differences this close, relatively, are equal.
EQUAL = 1e-9
_WEEKS = 53


def weekly_profiles(facts: DataFrame, *, parameter: str = "pm25", year: int = 2019) -> DataFrame:
    """zip and its mean value of each week of the year (null where it has none)."""
    value = F.col("value")
    means = (facts.where((F.col("parameter") == parameter) & (value >= 0) & ~F.isnan(value)
                         & F.col("week").between(1, _WEEKS) & (utc_year("time") == year))
             .groupBy("zip", "week").agg(F.avg("value").alias("mean")))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "mean")))
    return (means.groupBy("zip").agg(by_week.alias("_m"))
            .select("zip", F.array(*[F.try_element_at("_m", F.lit(w)) for w in range(1, _WEEKS + 1)])
                    .alias("means")))


def _compare(keep: int, min_weeks: int):
    def matrix(means) -> np.ndarray:
        return np.asarray(means, dtype=np.float64).reshape(-1, _WEEKS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = matrix(row.means), matrix(row.peer_means)
                total, weeks = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)), dtype=np.int64)
                for w in range(_WEEKS):
                    gap = a[:, w, None] - b[None, :, w]
                    both = ~np.isnan(gap)
                    total += np.where(both, gap * gap, 0.0)
                    weeks += both
                names = {s: i for i, s in enumerate({s for x in (*row.states, *row.peer_states) for s in x})}

                def states(lists) -> np.ndarray:
                    table = np.zeros((len(lists), len(names)), dtype=np.float32)
                    for i, found in enumerate(lists):
                        table[i, [names[s] for s in found]] = 1
                    return table
                peers = (weeks >= min_weeks) & (states(row.states) @ states(row.peer_states).T == 0)
                peers &= np.asarray(row.zips)[:, None] != np.asarray(row.peer_zips)[None, :]
                far = np.where(peers, np.sqrt(total / np.maximum(weeks, 1)), np.inf)
                last = np.partition(far, min(keep, len(b)) - 1, axis=1)[:, min(keep, len(b)) - 1]
                # Ties of the last place stay, with some slack; ranks are settled later.
                i, j = np.nonzero(peers & (far <= last[:, None] * (1 + 4 * EQUAL)))
                yield pd.DataFrame({"zip": np.asarray(row.zips)[i], "peer_zip": np.asarray(row.peer_zips)[j],
                                    "difference": far[i, j], "weeks": weeks[i, j]})
    return run


def nearest_peers(profiles: DataFrame, centroids: DataFrame, *, keep: int = 5,
                  min_weeks: int = 26) -> DataFrame:
    """Each ZIP's ``keep`` nearest peers by root mean square difference, ties included.

    Peers share at least ``min_weeks`` weeks and no state. ``profiles`` comes from
    :func:`weekly_profiles`. Output: zip, peer_zip, rank, difference, weeks.
    """
    states = (centroids.groupBy(F.col("zip").cast("int").alias("zip"))
              .agg(F.collect_set("state_id").alias("states")))
    rows = profiles.join(states, "zip").checkpoint()
    blocks = rows.count() // BLOCK + 1
    items = (rows.groupBy(F.pmod(F.xxhash64("zip"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("zip", "means", "states")).alias("items"))
             .select("block", F.col("items.zip").alias("zips"),
                     F.flatten("items.means").alias("means"), F.col("items.states").alias("states")))
    peers = items.select(F.col("block").alias("peer"), F.col("zips").alias("peer_zips"),
                         F.col("means").alias("peer_means"), F.col("states").alias("peer_states"))
    # Each block meets every block once, in tasks of their own.
    pairs = (items.withColumn("peer", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(peers, "peer")
             .repartition(blocks * blocks, "block", "peer").drop("block", "peer"))
    near = pairs.mapInPandas(_compare(keep, min_weeks),
                             "zip int, peer_zip int, difference double, weeks long")
    order = Window.partitionBy("zip").orderBy("difference", "peer_zip")
    rank = F.row_number().over(order)
    before = F.lag("difference").over(order)
    own = F.when(before.isNull() | (F.col("difference") > before * (1 + EQUAL)), rank)
    return (near.withColumn("_own", own)
            .withColumn("rank", F.max("_own").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("rank") <= keep)
            .select("zip", "peer_zip", "rank", "difference", "weeks"))
