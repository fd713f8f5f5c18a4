"""Live ingest: landed NDJSON files into the facts and the mart, file by file.

The stream takes landed files one per trigger and drains what is waiting
(``availableNow``). A file is read by line, so several tasks share a large one.
Every micro-batch, inside ``foreachBatch``:

1. judges each file (schema verdict);
2. numbers the lines of rejected files and appends them to the quarantine
   table, once;
3. parses accepted lines, normalizes them, keeps one country and tags them
   with ZIP codes through a fresh read of the station index, so index rows
   added between files apply to later files;
4. writes the facts, then the one-ZIP mart, both as one load named after
   the batch's first accepted file, replacing that load whole.

The checkpoint commits a batch only after ``foreachBatch`` returns, i.e.
after both writes; a batch replayed after a crash has the same files and
rewrites exactly its own load, so a restart converges to an uninterrupted run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.config import COUNTRY, ZIP_CODE
from airshed.functions.time import utc_date
from airshed.operators import landing
from airshed.operators.enrich import tag_with_zip
from airshed.operators.normalize import normalize_readings, us_readings
from airshed.operators.station_index import active_stations
from airshed.schemas import FACT_COLUMNS, QUARANTINE_SCHEMA
from airshed.session import ensure_utc, session_conf
from airshed.sources.warehouse import (
    create_table_if_absent, read_station_index, write_facts, write_mart_rows,
)

LOAD_PREFIX = "live/"
#: Waiting files that a batch takes where the result does not depend on the batches.
BACKLOG = 1000

VERDICT_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("problems", T.ArrayType(T.StringType())),
    T.StructField("json_lines", T.LongType()), T.StructField("bad_lines", T.LongType()),
])


def landing_root(landing_glob: str) -> str:
    """The folder above the first wildcard of a glob."""
    parts = landing_glob.split("/")
    wild = next((i for i, p in enumerate(parts) if re.search(r"[*?\[{]", p)), len(parts) - 1)
    return "/".join(parts[:wild])


def file_key_of(path: F.Column, root: str) -> F.Column:
    """The object key of a landed file: its decoded path below the landing root."""
    # A plus sign stands for itself in a path, unlike in a query string.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    folder = unquote(urlparse(root).path).rstrip("/") + "/"
    return F.substring(plain, F.instr(plain, folder) + len(folder), F.length(plain))


def landed_lines(text: DataFrame, root: str) -> DataFrame:
    """Lines of landed files: line, file_key, and the block of the file they stand in.

    ``text`` is a text source read with ``lineSep`` set to a newline.
    """
    return text.select(F.col("value").alias("line"),
                       file_key_of(F.col("_metadata.file_path"), root).alias("file_key"),
                       F.col("_metadata.file_block_start").alias("block"))


def numbered(lines: DataFrame) -> DataFrame:
    """``lines`` of whole files as (file_key, line_no, line), numbered from 1 in each file.

    One task reads a block in order, so the row ids of its lines are gapless. With
    the number of lines in the blocks before it they give the place in the file,
    and no task has to gather a file.
    """
    rows = lines.withColumn("_id", F.monotonically_increasing_id())
    before = Window.partitionBy("file_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("file_key", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("file_key", "block",
                      (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (rows.join(shifts, ["file_key", "block"])
            .select("file_key", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line"))


class LandedBatchLoader:
    """Loads one micro-batch of landed files into a warehouse folder.

    ``warehouse`` receives ``facts``, ``mart`` and ``quarantine`` tables.
    ``centroids`` (optional) lets each batch first add its own newly active
    stations to the stored index. ``on_facts_written`` is called with the
    batch id between the two writes (for metrics or fault drills).
    """

    def __init__(self, spark: SparkSession, *, index_path: str, warehouse: str,
                 country: str = COUNTRY, zip_code: int = ZIP_CODE,
                 centroids: DataFrame | None = None,
                 on_facts_written: Callable[[int], None] | None = None):
        self.spark = spark
        self.index_path = index_path
        self.warehouse = warehouse
        self.country = country
        self.zip_code = zip_code
        self.centroids = centroids
        self.on_facts_written = on_facts_written

    @property
    def facts_path(self) -> str:
        return f"{self.warehouse}/facts"

    @property
    def mart_path(self) -> str:
        return f"{self.warehouse}/mart"

    @property
    def quarantine_path(self) -> str:
        return f"{self.warehouse}/quarantine"

    def quarantine(self, lines: DataFrame, verdicts: DataFrame) -> None:
        create_table_if_absent(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)
        known = (self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)
                 .select("file_key").distinct())
        (landing.rejected_lines(lines, verdicts).join(known, "file_key", "left_anti")
         .write.mode("append").parquet(self.quarantine_path))

    def readings(self, lines: DataFrame, verdicts: DataFrame) -> DataFrame:
        """Flat readings of the accepted files, with their file key."""
        raw = landing.parse_lines(landing.accepted_lines(lines, verdicts))
        return normalize_readings(raw, carry=["file_key"])

    def load(self, lines: DataFrame, batch_id: int,
             load_id: str | None = None) -> dict[str, tuple[bool, int, int]]:
        """Judge, quarantine and load the files of one micro-batch, given by line.

        The verdicts (one small row per file of the batch) are collected
        once; the quarantine write runs only when a file is rejected. Returns
        for each file whether it was accepted and its rows in facts and mart.
        The load is named ``load_id``, or after its first accepted file; a repeated
        load of one name replaces the earlier one.
        """
        # The batch's own session carries the stream's settings (for example
        # its shuffle-partition count); every query of the batch uses it.
        self.spark = lines.sparkSession
        ensure_utc(self.spark)
        lines = lines.persist()
        try:
            rows = landing.file_verdicts(lines).collect()
            verdicts = self.spark.createDataFrame(rows, VERDICT_SCHEMA)
            accepted = [r.file_key for r in rows if r.accepted]
            rejected = [r.file_key for r in rows if not r.accepted]
            if rejected:
                self.quarantine(numbered(lines.where(F.col("file_key").isin(rejected))), verdicts)
            loaded = (self._load_accepted(lines, verdicts, load_id or LOAD_PREFIX + min(accepted), batch_id)
                      if accepted else {})
            return {r.file_key: (r.accepted, *loaded.get(r.file_key, (0, 0))) for r in rows}
        finally:
            lines.unpersist()

    def _load_accepted(self, lines: DataFrame, verdicts: DataFrame, load_id: str,
                       batch_id: int) -> dict[str, tuple[int, int]]:
        flat = us_readings(self.readings(lines, verdicts), self.country)
        if self.centroids is not None:
            self._refresh_index(flat)
        index = read_station_index(self.spark, self.index_path)
        facts = (tag_with_zip(flat, index).withColumn("zip", F.col("zip").cast("int"))
                 .select("file_key", *FACT_COLUMNS).persist())
        in_mart = F.col("zip") == F.lit(self.zip_code)
        try:
            self.store(facts, load_id, batch_id)
            counts = facts.groupBy("file_key").agg(F.count(F.lit(1)).alias("facts"),
                                                   F.count_if(in_mart).alias("mart_facts"))
            return {r.file_key: (r.facts, r.mart_facts) for r in counts.collect()}
        finally:
            facts.unpersist()

    def store(self, facts: DataFrame, load_id: str, batch_id: int) -> None:
        """Write one load's facts, and those of the mart's ZIP to the mart."""
        write_facts(facts, self.facts_path, load_id)
        if self.on_facts_written is not None:
            self.on_facts_written(batch_id)
        # The mart comes from the batch's own facts: no re-listing of the
        # growing facts table per file.
        write_mart_rows(facts.where(F.col("zip") == F.lit(self.zip_code)), self.mart_path, load_id)

    def _refresh_index(self, flat: DataFrame) -> None:
        from airshed.plans.ingest import add_new_stations
        add_new_stations(self.spark, self.index_path, active_stations(flat), self.centroids)


@contextmanager
def many_small_files(spark: SparkSession, batch_partitions: int | None = None) -> Iterator[None]:
    """Session settings for streams over landed files, most of which are tiny.

    A few tasks list the files instead of one task for each. Opening a file counts
    as 64 KB of reading instead of 4 MB, or one task would get all large files, as
    files are dealt out by size. ``batch_partitions`` sets the shuffle partitions
    of the per-batch queries. The block must last until the stream ends, as its
    source looks the settings up for every batch.
    """
    partitions = None if batch_partitions is None else str(batch_partitions)
    with (session_conf(spark, "spark.sql.shuffle.partitions", partitions),
          session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", "32"),
          session_conf(spark, "spark.sql.files.openCostInBytes", str(64 << 10))):
        yield


def landed_file_stream(spark: SparkSession, landing_glob: str, *,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of the lines of landed files, oldest file first; a batch holds whole files."""
    return landed_lines(spark.readStream.format("text").option("lineSep", "\n")
                        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_glob),
                        landing_root(landing_glob))


def ingest_landed_files(spark: SparkSession, landing_glob: str, checkpoint: str,
                        loader: LandedBatchLoader, *, max_files_per_trigger: int = 1,
                        batch_partitions: int | None = None) -> None:
    """Ingest every waiting landed file, one per trigger, then stop.

    ``batch_partitions`` sets the shuffle partitions of the per-batch
    queries (sized to one trigger's files rather than to the archive).
    """
    with many_small_files(spark, batch_partitions):
        query = (landed_file_stream(spark, landing_glob, max_files_per_trigger=max_files_per_trigger)
                 .writeStream.foreachBatch(loader.load)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def late_rows_per_file(readings: DataFrame, landed_on: F.Column) -> DataFrame:
    """Per file: readings with a valid time, and those over a day late.

    ``landed_on`` is the file's landing date; a reading is late when its
    UTC date is more than one day before it.
    """
    rows = readings.where(F.col("time").isNotNull()).withColumn("_landed", landed_on)
    return (rows.groupBy("file_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.datediff(F.col("_landed"), utc_date("time")) > 1, 1))
                 .alias("late_rows")))


def landing_date(file_key: F.Column) -> F.Column:
    """The date prefix (YYYY-MM-DD) of a landed file's key, or null without one."""
    return F.substring(file_key, 1, 10).try_cast("date")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of the table at ``path``.

    Dynamic partition overwrite replaces only that batch's partition, so a
    replayed batch rewrites its own rows and nothing else is removed.
    """
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


class PartialAggregateWriter:
    """Writes each micro-batch's partial aggregate as its own ``batch`` partition.

    Stored partials stay exactly-once per checkpoint; readers merge them.
    """

    def __init__(self, path: str, compute: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.compute = compute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(self.compute(batch), self.path, batch_id)


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Flat readings (with file_key) of the accepted ones among whole files."""
    verdicts = landing.file_verdicts(lines)
    raw = landing.parse_lines(landing.accepted_lines(lines, verdicts))
    return normalize_readings(raw, carry=["file_key"])


def stream_late_row_counts(spark: SparkSession, landing_glob: str, checkpoint: str,
                           out_path: str, *, max_files_per_trigger: int = BACKLOG) -> DataFrame:
    """Per accepted landed file: readings and readings over a day late.

    Files arrive whole, so each batch's per-file counts are final and no state
    is kept between batches.
    """
    ensure_utc(spark)

    def counts(lines: DataFrame) -> DataFrame:
        verdicts = landing.file_verdicts(lines)
        raw = landing.parse_lines(landing.accepted_lines(lines, verdicts))
        per_file = late_rows_per_file(normalize_readings(raw, carry=["file_key"]),
                                      landing_date(F.col("file_key")))
        accepted = verdicts.where("accepted").select("file_key")
        # Every accepted file gets a row, also when none of its times parse.
        return (accepted.join(per_file, "file_key", "left")
                .fillna(0, subset=["rows", "late_rows"]))

    with many_small_files(spark):
        query = (landed_file_stream(spark, landing_glob, max_files_per_trigger=max_files_per_trigger).writeStream
                 .foreachBatch(PartialAggregateWriter(out_path, counts))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(out_path).select("file_key", "rows", "late_rows")


def stream_new_stations(spark: SparkSession, landing_glob: str, checkpoint: str,
                        index_path: str, out_path: str, *, country: str = COUNTRY,
                        max_files_per_trigger: int = BACKLOG) -> DataFrame:
    """Stations in the live stream that the station index does not know.

    Each batch writes a partial (station, first_seen, readings) aggregate of
    its unknown stations; the result merges the partials.
    """
    ensure_utc(spark)
    from airshed.operators.spatial import valid_point

    def unknown(lines: DataFrame) -> DataFrame:
        rows = us_readings(accepted_readings(lines), country).where(
            valid_point(F.col("latitude"), F.col("longitude")))
        index = read_station_index(spark, index_path).select("latitude", "longitude").distinct()
        return (rows.join(index, ["latitude", "longitude"], "left_anti")
                .groupBy("latitude", "longitude")
                .agg(F.min("time").alias("first_seen"), F.count(F.lit(1)).alias("readings")))

    with many_small_files(spark):
        query = (landed_file_stream(spark, landing_glob, max_files_per_trigger=max_files_per_trigger).writeStream
                 .foreachBatch(PartialAggregateWriter(out_path, unknown))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    return (spark.read.parquet(out_path).groupBy("latitude", "longitude")
            .agg(F.min("first_seen").alias("first_seen"), F.sum("readings").alias("readings")))
