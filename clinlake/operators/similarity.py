"""Exact edit-distance similarity join that avoids all-pairs comparison within a block.

If a string is split into `k + 1` segments, any string within `k` edits contains one of them
unchanged at a nearby position (Li, Deng, Wang and Feng, "Pass-Join", 2011). With that segment
removed, the remainders are still within `k` edits. Oversized candidate buckets can therefore be
split recursively by shared segment until each string has only a few candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.frames import union_all, with_columns_no_pushdown
from clinlake.operators.skew import lookup_join, tiled_join
from clinlake.sources.scratch import materialize, materialize_with_metrics

# Approximate candidates per string at which splitting a bucket is cheaper than comparing its pairs.
BUCKET_SPLIT_THRESHOLD = 48

# Larger buckets are split even if one join side is small, to avoid overloading a single task.
MAX_BUCKET_SIZE = 25_000


def find_similar_pairs(
    df: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int,
    crowded_from: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return all pairs `text_a` < `text_b` in a block with edit `distance` at most `max_edits`."""
    texts_df = materialize(
        df.selectExpr(f"{block_col} AS block", f"{text_col} AS text").distinct(),
        "texts",
    )
    entries_df = _bucket_by_length(texts_df, max_edits)
    finalized_dfs = []
    while (
        oversized := materialize_with_metrics(
            _find_oversized_buckets(entries_df, max_edits, crowded_from), "crowded"
        )
    ).count:
        finalized_dfs.append(lookup_join(entries_df, oversized, ["bucket"], "anti"))
        to_split_df = _strip_common_affixes(
            lookup_join(entries_df, oversized, ["bucket"], "semi"), max_edits
        )
        entries_df = materialize(
            _bucket_by_segment(to_split_df, max_edits), "candidates"
        )

    candidates_df = _find_candidate_pairs(
        union_all([*finalized_dfs, entries_df]), max_edits
    )
    pairs_df = with_columns_no_pushdown(
        candidates_df, distance=F.levenshtein("text_a", "text_b", max_edits)
    )
    return pairs_df.filter("distance > 0").withColumnRenamed("block", block_col)


def _bucket_by_length(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Index each string by length, and add probes for that length and up to `max_edits` shorter.

    `rest` is the part of the string not yet matched by its bucket; `width` is the length of that
    part in the bucket's indexed strings.
    """
    stack_args = ", ".join(
        ["false, 0", *(f"true, {length_diff}" for length_diff in range(max_edits + 1))]
    )
    return (
        texts_df.selectExpr(
            "*", f"stack({max_edits + 2}, {stack_args}) AS (probes, extra)"
        )
        .selectExpr(
            "block", "text", "probes", "text AS rest", "length(text) - extra AS width"
        )
        .filter("width >= 0")
        .selectExpr("*", "xxhash64(block, width) AS bucket")
    )


def _find_oversized_buckets(
    entries_df: DataFrame, max_edits: int, crowded_from: int
) -> DataFrame:
    """Return oversized buckets, except those with remainders so short that nearly all match."""
    candidate_count = "least(count_if(probes), count_if(NOT probes))"
    return (
        entries_df.filter(f"width > {max_edits}")
        .groupBy("bucket")
        .agg(
            F.expr(
                f"{candidate_count} >= {crowded_from} OR count(*) > {MAX_BUCKET_SIZE} AS is_crowded"
            )
        )
        .filter("is_crowded")
        .select("bucket")
    )


def _strip_common_affixes(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which leaves edit distances unchanged.

    Segments within those affixes would duplicate the bucket instead of splitting it.
    """

    def common_prefix_length_sql(text_sql: str) -> str:
        char_matches = f"zip_with(split(min({text_sql}), ''), split(max({text_sql}), ''), (a, b) -> a <=> b)"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    affixes_df = entries_df.groupBy("bucket").agg(
        F.expr(f"{common_prefix_length_sql('rest')} AS prefix"),
        F.expr(f"{common_prefix_length_sql('reverse(rest)')} AS suffix"),
        F.expr(f"min(width) - {max_edits + 1} AS spare"),
    )
    trim_lengths_df = affixes_df.selectExpr(
        "bucket", "least(prefix, spare) AS head", "least(prefix + suffix, spare) AS cut"
    )
    return lookup_join(
        entries_df, materialize_with_metrics(trim_lengths_df, "cuts"), ["bucket"]
    ).withColumns(
        {
            "rest": F.expr("substr(rest, head + 1, length(rest) - cut)"),
            "width": F.expr("width - cut"),
        }
    )


def _bucket_by_segment(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per segment, and each probe to one per possible offset.

    Some segment `i` has at most `i` edits before it and `k - i` after it, which bounds its shift.
    """
    length_diff = "(length(rest) - width)"
    edits_after = f"({max_edits} - segment)"
    shifts = f"sequence(greatest(-segment, {length_diff} - {edits_after}), least(segment, {length_diff} + {edits_after}))"
    return (
        entries_df.selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr(
            "*",
            f"int(segment * width DIV {max_edits + 1}) AS skipped",
            f"int((segment + 1) * width DIV {max_edits + 1}) - skipped AS size",
        )
        .selectExpr("*", f"explode(IF(probes, {shifts}, array(0))) AS shift")
        .selectExpr(
            "block",
            "text",
            "probes",
            "overlay(rest, '', skipped + shift + 1, size) AS rest",
            "width - size AS width",
            "xxhash64(bucket, segment, substr(rest, skipped + shift + 1, size)) AS bucket",
        )
    )


def _find_candidate_pairs(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct string pairs that share a bucket and have remainders within `max_edits`.

    Buckets with very short remainders can't be split by segment, so large ones use a tiled join.
    """

    def select_side(condition: str, alias: str) -> DataFrame:
        columns = ["bucket", "block", f"text AS {alias}", f"rest AS {alias}_rest"]
        return entries_df.filter(condition).selectExpr(*columns)

    return (
        tiled_join(
            select_side("probes", "longer"),
            select_side("NOT probes", "shorter"),
            ["bucket", "block"],
        )
        .filter("shorter < longer OR length(shorter_rest) < length(longer_rest)")
        .filter(F.levenshtein("shorter_rest", "longer_rest", max_edits) >= 0)
        .select(
            "block",
            F.least("shorter", "longer").alias("text_a"),
            F.greatest("shorter", "longer").alias("text_b"),
        )
        .distinct()
    )
