"""Time-based train/test split of the order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, datediff, lit

from orderlake.storage.scratch import Scratch


def with_days_from_cutoff(
    df: DataFrame, held_out_days: int, scratch: Scratch
) -> DataFrame:
    """Materialize ``df`` and add ``day_no``, the number of days from the cutoff to each row's ``day``.

    The cutoff is ``held_out_days`` before the latest day, so models must train only on rows with ``day_no <= 0``.
    """
    materialized = scratch.materialize(df)
    cutoff = materialized.agg(date_sub(F.max("day"), held_out_days)).first()[0]
    return materialized.withColumn("day_no", datediff("day", lit(cutoff).cast("date")))
