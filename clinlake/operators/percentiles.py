"""Exact percentiles for groups of any size.

Spark's `percentile` buffers all distinct values of a group in one task's memory. This module counts
the occurrences of each value instead, then derives its rank range from the cumulative count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.ordered import OrderedGroups, group_sum, running_sum
from clinlake.operators.skew import HotGroups


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Compute the named percentiles, the maximum (`greatest`) and any `sums` for each group.

    Percentiles ignore nulls and interpolate linearly between the two nearest values.
    """
    sums = sums or {}
    tie_aggs = [
        F.count(value_col).alias("tied"),
        *(F.sum(col).alias(name) for name, col in sums.items()),
    ]
    ranked = OrderedGroups.of(df, keys, [value_col], tie_aggs, hot).scan(
        up_to=running_sum("tied"), in_group=group_sum("tied")
    )
    return ranked.per_group(
        lambda counts_df: counts_df.groupBy(*keys).agg(
            *(
                _interpolate_percentile(value_col, quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
            F.max(value_col).alias("greatest"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def _interpolate_percentile(value_col: str, quantile: float) -> Column:
    rank = f"{quantile}D * (in_group - 1)"
    lower = f"min(IF(up_to > floor({rank}), {value_col}, NULL))"
    upper = f"min(IF(up_to > ceil({rank}), {value_col}, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")
