"""Delivering rows in groups of a fixed size.

Neighbouring rows of a partition share a group. The last, smaller group of
every partition ends with it, so no row is held back for a later delivery.
Each delivery has a number and replaces what an earlier attempt of the same
number left behind, however many partitions that one had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def in_groups(df: DataFrame, threshold: int = 2) -> DataFrame:
    """Add ``group_id``, shared by at most ``threshold`` rows."""
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    row = F.monotonically_increasing_id()
    place = row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return df.withColumn("group_id", F.concat_ws("-", F.shiftright(row, _ROW_BITS).cast("string"),
                                                 F.floor(place / threshold).cast("string")))


def deliver_in_groups(df: DataFrame, target: str, threshold: int = 2, delivery: int = 0) -> None:
    """Write the rows with their ``group_id`` as JSON lines to the folder of this delivery in ``target``."""
    (in_groups(df, threshold).withColumn("delivery", F.lit(delivery).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").json(target))


def read_delivered(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All delivered rows with their ``group_id``, which is unique within a ``delivery``."""
    return spark.read.schema(f"{schema}, group_id string, delivery bigint").json(target)
