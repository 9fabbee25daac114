"""Select the top-ranked rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in ``place``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed key shuffles only ``count`` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).where(
        f"place <= {count}"
    )


def best_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the top row per key."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def best_with_ties(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the top row per key, including ties."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("place", F.rank().over(window)).where("place = 1").drop("place")
    )
