"""Column expressions for arrays and spans (structs with ``start`` and ``end`` fields).

Offsets are zero-based and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build a large numeric array as a single literal in the query plan."""
    elements = F.split(F.lit(",".join(map(str, values))), ",")
    return F.array_remove(elements, "").cast(f"array<{element_type}>")


def array_indexes(items: Column) -> Column:
    """Return the zero-based index of each array element."""
    return F.transform(items, lambda _, index: index)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine`` in O(log n) passes."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan_array(items: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(powers, items, scan_step)

    return let(values, scan_array)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                sorted_spans[i]["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        def merge_groups(group_starts: Column) -> Column:
            def build_span(first: Column, group_idx: Column) -> Column:
                last = (
                    F.coalesce(F.get(group_starts, group_idx + 1), F.size(sorted_spans))
                    - 1
                )
                return F.struct(
                    sorted_spans[first]["start"].alias("start"),
                    max_ends[last].alias("end"),
                )

            return F.transform(group_starts, build_span)

        return let(F.filter(array_indexes(sorted_spans), is_group_start), merge_groups)

    bounds = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    )
    return let(
        F.sort_array(bounds),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous character range covered by ``spans`` with ``replacement``."""

    def redact(merged_spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
        ends = F.concat(merged_spans["start"], F.array(F.length(text)))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
        )
        return F.when(
            F.size(merged_spans) > 0, F.array_join(segments, replacement)
        ).otherwise(text)

    return let(merge_spans(spans), redact)
