"""Upsert rows into a stored table by key."""

from pyspark.sql import Column, DataFrame

from clinlake.frames import union_all
from clinlake.operators.skew import lookup_join
from clinlake.sources.lakehouse import PARTITION_PATH_COLUMN, Lakehouse, ProgressMarker
from clinlake.sources.scratch import MaterializedFrame


def upsert(
    lake: Lakehouse,
    table: str,
    df: DataFrame,
    keys: MaterializedFrame,
    marker: ProgressMarker | None = None,
    partition_filter: Column | str = "true",
) -> None:
    """Delete the rows matching `keys` and insert `df`, rewriting only the affected partitions.

    Only partitions selected by `partition_filter` are searched for the keys.
    """
    if lake.has_mark(table, marker):
        return
    key_columns = keys.rows.columns
    matched_df = lookup_join(
        lake.located(table).filter(partition_filter), keys, key_columns, "semi"
    )
    if partitions := [
        path
        for (path,) in matched_df.select(PARTITION_PATH_COLUMN).distinct().collect()
    ]:
        unmatched_df = lookup_join(
            lake.rows_at(lake.describe(table), partitions), keys, key_columns, "anti"
        )
        df = union_all([unmatched_df, df])
    lake.rewrite(table, partitions, df, marker)
