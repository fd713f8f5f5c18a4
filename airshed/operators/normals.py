"""What is normal for a ZIP and week: a stored baseline that outliers do not move.

The baseline keeps a quantile sketch for each year, ZIP, pollutant, unit and week.
Sketches merge, so any span of years is summed up without its facts, and a further
year is added by reading that year alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.time import utc_year
from airshed.operators.units import in_common_units

#: Size of a sketch: ranks are off by about a thousandth, and exact up to this many values.
SKETCH_SIZE = 3000
#: Evenly spaced values read from a sketch, among which a fact's place is counted.
MARKS = 250
_SERIES = ["zip", "parameter", "unit", "week"]


def add_to_baseline(facts: DataFrame, path: str) -> None:
    """Store the baseline of each calendar year (UTC) in ``facts``, replacing these years only.

    Values below zero, NaNs and facts without a time or week are left out.
    """
    value = F.col("value")
    known = (value >= 0) & ~F.isnan(value) & F.col("time").isNotNull() & F.col("week").isNotNull()
    (in_common_units(facts.where(known))
     .groupBy(utc_year("time").alias("year"), *_SERIES)
     .agg(F.count(F.lit(1)).alias("n"),
          F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def against_baseline(facts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each fact beside the earlier years' values of its ZIP, pollutant, unit and week.

    Adds ``history`` (their number), ``typical`` (their median) and ``share_below``
    (the share of them that is strictly smaller, within half a hundredth); the last two
    are null without history.
    """
    facts = in_common_units(facts).withColumn("year", utc_year("time"))
    asked = facts.select(*_SERIES, "year").distinct().alias("asked")
    past = baseline.alias("past")
    same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"past.{c}")) for c in _SERIES]
    earlier = F.col("past.year") < F.col("asked.year")
    summed = (asked.join(past, [*same, earlier])
              .groupBy(*[F.col(f"asked.{c}").alias(f"_{c}") for c in [*_SERIES, "year"]])
              .agg(F.sum("n").alias("history"),
                   F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
              .withColumn("typical", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
              .withColumn("_marks", F.kll_sketch_get_quantile_double(
                  "_sketch", F.array(*[F.lit((i + 0.5) / MARKS) for i in range(MARKS)]))))
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*_SERIES, "year"]]
    below = F.size(F.filter("_marks", lambda mark: mark < F.col("value")))
    return (facts.join(summed, on, "left")
            .select("time", "zip", "parameter", "unit", "value",
                    F.coalesce("history", F.lit(0)).alias("history"),
                    "typical", F.when(F.col("_marks").isNotNull(), below / MARKS).alias("share_below")))
