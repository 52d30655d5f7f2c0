"""String and array column expressions that run in near-linear time, even on very long rows."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.names import column


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), document_text().alias("text"))


def set_aside(names: Sequence[str]) -> list[Column]:
    """Alias passthrough columns to temporary names that do not collide with operator columns."""
    return [column(name).alias(f"_aside_{index}") for index, name in enumerate(names)]


def restore_columns(
    df: DataFrame, result_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Select `result_cols`, then restore the `set_aside` columns whose names do not conflict."""
    restored_cols = [
        F.col(f"_aside_{index}").alias(name)
        for index, name in enumerate(names)
        if name.lower() not in result_cols
    ]
    return df.select(*result_cols, *restored_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; array functions otherwise recompute it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `translate` is much slower than `lower`, which is equivalent on pure ASCII text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative numbers, as longs.

    The stride doubles at each step (Hillis-Steele scan). Appending one total at a time would take
    quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda total, i: merge(total, F.coalesce(F.get(acc, i - stride), F.lit(0))),
        )

    def scan(initial: Column) -> Column:
        last_step = F.length(F.bin(F.size(initial))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values.cast("array<long>"), scan)


def cumulative_sum(values: Column) -> Column:
    return prefix_scan(values, lambda left, right: left + right)


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as `start, end, value` structs.

    Offsets are measured with `length_fn` (code points by default), and `end` is exclusive. The
    pattern must not match an empty string. `text` is evaluated twice, so pass a plain column.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = F.zip_with(
            matches,
            cumulative_sum(lengths),
            lambda value, end: F.struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def between(text: Column, start: Column, end: Column) -> Column:
    """Return the substring `[start, end)`, using zero-based code point offsets."""
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
