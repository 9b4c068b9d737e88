"""Personal data (PII) detection and masking with built-in functions only, in one shuffle-free pass.

Regular expressions find candidate spans, validators check them, and context words adjust the score.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.frames import with_columns_no_pushdown
from clinlake.llm.recognizers import NEGATIVE_CONTEXT_WORDS, RECOGNIZERS, Recognizer

DEFAULT_SCORE_THRESHOLD = 0.5

_CONTEXT_GAIN, _CONTEXT_LOSS = 0.35, 0.2
_CHARS_BEFORE, _CHARS_AFTER = 40, 20

# Spark scans a string from the start to find an offset, so masking slices short blocks instead.
_BLOCK_CHARS = 256


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add `spans`: the `start`, `end`, `kind` and `score` of each match that meets the threshold.

    Offsets are zero-based and in code points, and the end is exclusive. Spans are sorted by start,
    then by recognizer order; spans of different kinds may overlap. A null text has no spans, and
    each row is processed independently, regardless of its id.
    """
    spans = _detect_spans(F.col("text"), recognizers, threshold)
    return with_columns_no_pushdown(documents.drop("spans"), spans=spans)


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each span in `text` with its kind, such as `[EMAIL]`. A null text stays null.

    Overlapping spans are merged and labelled with the kind of the first.
    """
    text = F.col("text")

    def mask_text(spans: Column) -> Column:
        max_ends = _prefix_scan(spans["end"], F.greatest)
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        masked = _let(_mask_spans, blocks, spans, F.array_prepend(max_ends, 0))
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return documents.withColumn(
        "text", _let(mask_text, _detect_spans(text, recognizers, threshold))
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            _score_candidate_spans(text, recognizer, rank)
        )
    candidates = (
        F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(F.array())
        for prefilter, spans in spans_by_prefilter.items()
    )
    accepted = F.filter(F.concat(*candidates), lambda span: span["score"] >= threshold)
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("rank"))


def _score_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all candidate spans for one recognizer; invalid spans get a null score.

    Spark doesn't expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            score = _score_with_context(recognizer, before=gaps[i], after=gaps[i + 1])
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.is_valid(matches[i]), score).alias("score"),
            )

        return F.transform(_prefix_scan(end_deltas, lambda a, b: a + b), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _let(locate_matches, matches, F.split(text, recognizer.pattern))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _let(
        build_spans_if_matched, F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(_CHARS_BEFORE)), after.substr(1, _CHARS_AFTER)
    )

    def score_keywords(words: Sequence[str], weight: float) -> Column:
        has_keyword = context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        )
        return F.when(has_keyword, weight).otherwise(0.0)

    adjustment = score_keywords(recognizer.context, _CONTEXT_GAIN) - score_keywords(
        NEGATIVE_CONTEXT_WORDS, _CONTEXT_LOSS
    )
    return F.round(F.least(F.lit(1.0), recognizer.score + adjustment), 2)


def _mask_spans(blocks: Column, spans: Column, reach: Column) -> Column:
    """Rebuild the text from `blocks` with its spans masked.

    `reach[i]` is the maximum end offset of the spans before span `i`; the last entry covers all.
    """

    def slice_text(start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)

    def build_masked_segment(span: Column, i: Column) -> Column:
        start = span["start"]
        label = F.format_string("[%s]", F.upper(span["kind"]))
        return F.when(start >= reach[i], F.concat(slice_text(reach[i], start), label))

    suffix = slice_text(F.array_max(reach), F.size(blocks) * _BLOCK_CHARS)
    return F.concat_ws("", F.transform(spans, build_masked_segment), suffix)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of positive numbers in a logarithmic number of passes.

    Appending to an array value by value would copy it each time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        get_lagged = lambda i: F.coalesce(F.get(acc, i - stride), F.lit(0))
        return F.transform(acc, lambda value, i: combine(value, get_lagged(i)))

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            scan_step,
        )

    return _let(scan, values.cast("array<int>"))


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate `values` once and pass them to `body`.

    Spark would otherwise re-evaluate them for each element when they are used inside a lambda.
    """
    names = [f"value_{index}" for index in range(len(values))]
    bindings = F.array(
        F.struct(*(value.alias(name) for value, name in zip(values, names)))
    )
    return F.transform(
        bindings, lambda fields: body(*(fields[name] for name in names))
    )[0]
