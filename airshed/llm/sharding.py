"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text, then of their id, so copies of
a text lie together. The order's cut points are found without sorting: exact
byte counts under candidate boundaries are taken over all partitions, and the
boundaries are refined only where a cut point is still too coarse. Then every
document moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import written

#: Key digits that one count refines: 16 ** 3 candidate boundaries for each cut.
DIGITS = 3
#: Cells of a shard that are numbered on their own.
CELLS = 256


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def order_key(text: Column, doc_id: Column) -> Column:
    """32 hexadecimal digits: the text's hash, then the id's."""
    def digits(hashed: Column) -> Column:
        return F.lpad(F.hex(hashed), 16, "0")
    return F.concat(digits(F.xxhash64(text)), digits(F.xxhash64(doc_id)))


def splitters(keyed: DataFrame, shards: int, tolerance: float = 0.002) -> list[str]:
    """Keys at which the next shard begins, for rows (key, size).

    A cut is settled once the bytes below it are within ``tolerance`` of a
    shard from the ideal, or no further key lies between. Each round counts
    only the rows around open cuts and returns at most 4,096 rows for each.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    found: dict[int, str] = {}
    open_cuts = {k: ("", 0) for k in range(1, shards)}  # cut: (key prefix, bytes below it)
    length = 0
    while open_cuts:
        length = min(32, length + DIGITS)
        prefixes = sorted({prefix for prefix, _ in open_cuts.values()})
        near = keyed if prefixes == [""] else keyed.where(
            F.substring("key", 1, len(prefixes[0])).isin(prefixes))
        bins = (near.groupBy(F.substring("key", 1, length).alias("bin"))
                .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
                .collect())
        bins.sort(key=lambda row: row["bin"])
        for cut, (prefix, below) in list(open_cuts.items()):
            ideal = total * cut / shards
            for row in (r for r in bins if r["bin"].startswith(prefix)):
                if below + row["size"] >= ideal:
                    break
                below += row["size"]
            before, after = ideal - below, below + row["size"] - ideal
            if min(before, after) <= tolerance * total / shards or row["low"] == row["high"]:
                # "G" follows every hexadecimal digit, so it ends the bin.
                found[cut] = row["bin"] if before <= after else row["bin"] + "G"
                del open_cuts[cut]
            else:
                open_cuts[cut] = (row["bin"], below)
    return [found[k] for k in sorted(found)]


def shard_documents(docs: DataFrame, shards: int, *, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with size, shard (from 0) and slot (gapless from 0 in each shard).

    Shards differ in bytes by about one document. Null texts and ids are sharded
    like others; columns named size, shard or slot are replaced. Rows that repeat
    both id and text cannot be told apart and stay in one shard.
    """
    size, key = text_size(F.col(text)), order_key(F.col(text), F.col(doc_id))
    keyed = written(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    cuts = splitters(keyed, shards)

    def shard(key: Column) -> Column:
        return sum((F.when(key >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")

    def cell(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")

    # At most shards x CELLS rows, however many documents there are.
    counts = keyed.groupBy(shard(F.col("key")).alias("shard"), cell(F.col("key")).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_cell").orderBy("_key")
    placed = (docs.withColumn("size", size).withColumn("_key", key)
              .withColumn("shard", shard(F.col("_key"))).withColumn("_cell", cell(F.col("_key")))
              .withColumn("_place", F.row_number().over(own)))
    return (placed.join(F.broadcast(starts), ["shard", "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .drop("_key", "_cell", "_place", "_start"))
