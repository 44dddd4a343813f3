"""The vehicle-driver list: empty-column cleanup and the set of driver keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keys_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()), T.StructField("is_driver", T.BooleanType())])


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop all-null columns, then rows whose kept columns are all null.

    The per-column non-null counts come back as one row; empty strings and
    blanks are values.  Repeated rows stay.
    """
    if not df.columns:
        return df
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    kept = [c for c in df.columns if counts[c] > 0]
    if not kept:
        return df.select(*df.columns).limit(0)
    return df.select(*kept).na.drop(how="all")


def load_drivers(listing: DataFrame | None, spark: SparkSession | None = None, key: str = "account_id") -> DataFrame:
    """Distinct non-null driver keys, compared exactly as written, with is_driver true.

    The key column keeps its name (account_id for attendance, emp_id for leave
    deductions).  A missing list (None) or a list without the key column gives
    an empty frame with the same schema.
    """
    if listing is None or key not in listing.columns:
        if spark is None:
            spark = listing.sparkSession if listing is not None else SparkSession.getActiveSession()
        return spark.createDataFrame([], _keys_schema(key))
    return (
        listing.filter(F.col(key).isNotNull())
        .select(F.col(key))
        .distinct()
        .withColumn("is_driver", F.lit(True))
    )
