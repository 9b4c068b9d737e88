"""Top-N selection, globally or per group.

Spark applies these limits in every map task before it shuffles, so a key with billions of rows
sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `position` column."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn("position", position).filter(f"position <= {limit}")
    return ranked_df.withColumn("position", F.expr("bigint(position)"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values (nulls lowest)."""
    return top_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "position"
    )


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows, with a 1-based `position` as the first column."""
    position = (
        F.row_number().over(Window.orderBy(*order_by)).cast("long").alias("position")
    )
    return df.orderBy(*order_by).limit(limit).select(position, "*")
