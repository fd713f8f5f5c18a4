"""Arrow-batched pandas equivalents of native column expressions.

Each function returns the same values as its native counterpart (see the
tests). They exist for feeds whose parsing must run in Python; the native
expressions stay the default because they run inside whole-stage codegen and
let filters reach the scan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.TimestampType())
def event_time_pandas(local_text: pd.Series) -> pd.Series:
    """Instant of an ISO 8601 text with offset; unparseable text gives null."""
    instant = local_text.str.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d.*(Z|[+-]\d\d(:\d\d)?)$", na=False)
    return pd.to_datetime(local_text.where(instant), utc=True, errors="coerce", format="ISO8601")


@F.pandas_udf(T.IntegerType())
def iso_week_pandas(ts: pd.Series) -> pd.Series:
    """ISO week of an instant's UTC date (session time zone UTC)."""
    return ts.dt.isocalendar().week.astype("Int32")


@F.pandas_udf(T.IntegerType())
def day_of_year_pandas(ts: pd.Series) -> pd.Series:
    """Day of the year of an instant's UTC date."""
    return ts.dt.dayofyear.astype("Int32")


def equals_pandas(value) -> Column:
    """A boolean pandas UDF testing equality with ``value`` (null gives null)."""
    @F.pandas_udf(T.BooleanType())
    def equals(s: pd.Series) -> pd.Series:
        return (s == value).astype("boolean").mask(s.isna())
    return equals


@F.pandas_udf(T.DoubleType())
def manhattan_distance_pandas(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series,
                              lng2: pd.Series) -> pd.Series:
    """|lat1 - lat2| + |lng1 - lng2|."""
    return (lat1 - lat2).abs() + (lng1 - lng2).abs()


def dense_rank_pandas(df: DataFrame, keys: list[str], order: str, out: str = "rank") -> DataFrame:
    """Dense rank of ``order`` within ``keys`` groups, computed per group in pandas.

    A scalar UDF cannot run over a window, so the ranking is a grouped map;
    each group must fit in one Python worker.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.IntegerType())])

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf[out] = pdf[order].rank(method="dense", na_option="top").astype("int32")
        return pdf

    return df.groupBy(*keys).applyInPandas(rank, schema)
