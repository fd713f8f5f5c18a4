"""Parquet warehouse tables: facts, the one-ZIP mart and the station index.

Layout of the fact table: Hive-style partitions ``load_id=/year=/parameter=``
with files clustered and sorted by (zip, time) inside each partition, so that
a dashboard lookup prunes on year and pollutant and skips row groups by ZIP
statistics. Every load owns its ``load_id`` folder and overwrites it whole:
re-running a load replaces all its earlier rows, also those of years and
pollutants that the new attempt no longer has, and never touches other loads,
while repeated readings inside a load stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.time import utc_year
from airshed.schemas import FACT_COLUMNS, FACT_SCHEMA, STATION_INDEX_SCHEMA

FACT_PARTITIONS = ("load_id", "year", "parameter")
MART_PARTITIONS = ("load_id",)

FACTS_TABLE_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "parameter"]
    + [T.StructField("load_id", T.StringType()),
       T.StructField("year", T.IntegerType()),
       T.StructField("parameter", T.StringType())])
_MART_SCHEMA = T.StructType(list(FACT_SCHEMA.fields)
                            + [T.StructField("load_id", T.StringType())])


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed Parquet table at ``path`` unless one exists."""
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(*partition_by).parquet(path))


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_by: Sequence[str] = ()) -> None:
    """Create the typed table in the catalog if absent (CREATE TABLE IF NOT EXISTS).

    The table is a Parquet table at ``path``, so path-based writers and SQL
    readers see the same data.
    """
    create_table_if_absent(spark, path, schema, partition_by)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
              f"{partitions} LOCATION '{path}'")


def load_folder(path: str, load_id: str) -> str:
    """The folder of one load in a table whose first partition is ``load_id``."""
    escaped = "".join(c if c.isalnum() or c in "-_." or ord(c) > 127 else f"%{ord(c):02X}"
                      for c in load_id)
    return f"{path.rstrip('/')}/load_id={escaped}"


def write_facts(facts: DataFrame, path: str, load_id: str, *,
                clustering: str = "hash") -> None:
    """Write one load of facts, replacing any earlier attempt of the same load.

    ``clustering="hash"`` (the default for loads) distributes rows on the
    output folder (year, parameter) plus a (zip, day) salt: a single pass
    over the input, few files per folder, and a busy ZIP still spreads over
    its days. ``"range"`` range-partitions on
    (year, parameter, zip, time) for the tightest ZIP ranges per file, at
    the price of a sampling pass that re-runs the input plan; use it when
    the input is itself a stored table. Each file is sorted by zip and time.
    """
    create_table_if_absent(facts.sparkSession, path, FACTS_TABLE_SCHEMA, FACT_PARTITIONS)
    out = _cluster(_folder_columns(facts), clustering)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "parameter").parquet(load_folder(path, load_id)))


# Shuffle partitions per expected (year, parameter) folder: the salt count of
# hash clustering is the shuffle-partition count divided by this.
_PARTITIONS_PER_SALT = 16


def _cluster(facts: DataFrame, clustering: str) -> DataFrame:
    if clustering == "range":
        out = facts.repartitionByRange("year", "parameter", "zip", "time")
    elif clustering == "hash":
        # Distribute on the output folder (year, parameter) plus a salt from
        # (zip, day): a task then mostly writes one folder (few, large
        # files), while a busy folder or ZIP spreads over many salts. The
        # salt count follows the shuffle-partition count, which is sized to
        # the data.
        partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = max(1, partitions // _PARTITIONS_PER_SALT)
        salt = F.pmod(F.xxhash64("zip", "day"), F.lit(salts))
        out = facts.repartition("year", "parameter", salt)
    else:
        raise ValueError(f"unknown clustering {clustering!r}")
    return out.sortWithinPartitions("year", "parameter", "zip", "time")


def _folder_columns(facts: DataFrame) -> DataFrame:
    """The stored columns of facts partitioned by year and pollutant.

    A partition folder cannot tell an empty pollutant name from a missing one,
    so ``empty_parameter`` keeps the difference in the files.
    """
    return (facts.select(*FACT_COLUMNS).withColumn("year", utc_year("time"))
            .withColumn("empty_parameter", F.col("parameter") == ""))


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Facts as written by ``_folder_columns``, with exact pollutant names.

    Named and nameless folders are read apart, so that filters on the
    pollutant still select folders.
    """
    stored = spark.read.schema(T.StructType(
        [T.StructField("empty_parameter", T.BooleanType()), *schema.fields])).parquet(path)
    nameless = stored.where("parameter IS NULL").withColumn(
        "parameter", F.when(F.col("empty_parameter"), F.lit("")))
    return (stored.where("parameter IS NOT NULL").unionByName(nameless)
            .select(*schema.fieldNames()))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with its partition columns (year, parameter, load_id)."""
    return _read_partitioned(spark, path, FACTS_TABLE_SCHEMA)


def write_mart(spark: SparkSession, facts_path: str, mart_path: str,
               load_id: str, zip_code: int) -> None:
    """Materialise one load's rows of ``zip_code`` from the written facts.

    Reading the facts table back (pruned to the load, filtered on zip)
    avoids recomputing or caching the load's whole input.
    """
    rows = read_facts(spark, facts_path).where(
        (F.col("load_id") == F.lit(load_id)) & (F.col("zip") == F.lit(zip_code)))
    write_mart_rows(rows, mart_path, load_id)


def _cluster_mart(rows: DataFrame) -> DataFrame:
    """Spread over day salts, sorted by time.

    The mart holds one ZIP, which may be the busiest one, so its rows are
    spread over salts of their day rather than sent to one task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("day"), F.lit(max(1, partitions // _PARTITIONS_PER_SALT)))
    return rows.repartition(salt).sortWithinPartitions("time")


def write_mart_rows(rows: DataFrame, mart_path: str, load_id: str) -> None:
    """Write one load's mart rows, replacing all its earlier ones, also by none."""
    create_table_if_absent(rows.sparkSession, mart_path, _MART_SCHEMA, MART_PARTITIONS)
    (_cluster_mart(rows.select(*FACT_COLUMNS)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(load_folder(mart_path, load_id)))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MART_SCHEMA).parquet(path)


def write_station_index(rows: DataFrame, path: str) -> None:
    """Append index rows to the stored index (created if absent)."""
    create_table_if_absent(rows.sparkSession, path, STATION_INDEX_SCHEMA)
    rows.select("latitude", "longitude", "zip").write.mode("append").parquet(path)


def read_station_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATION_INDEX_SCHEMA).parquet(path)


FACTS_BY_YEAR_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "parameter"]
    + [T.StructField("year", T.IntegerType()), T.StructField("parameter", T.StringType())])


def write_facts_by_year(facts: DataFrame, path: str, *, clustering: str = "range") -> None:
    """Rewrite facts partitioned by (year, parameter), files sorted by zip and time.

    Every row is written once per occurrence; a null time lands in the
    null-year partition. The default range clustering on (year, parameter,
    zip, time) keeps a busy ZIP spread over several files while each file
    covers a narrow ZIP range, so Parquet statistics skip row groups on ZIP
    lookups; its sampling pass re-reads the stored input table.
    """
    out = _cluster(_folder_columns(facts), clustering)
    out.write.mode("errorifexists").partitionBy("year", "parameter").parquet(path)


def read_facts_by_year(spark: SparkSession, path: str) -> DataFrame:
    return _read_partitioned(spark, path, FACTS_BY_YEAR_SCHEMA)
