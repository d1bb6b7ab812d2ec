"""Operations on arrays of spans: structs with a 0-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    get,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from larder.llm.columns import let


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted separately. There is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def replace_spans(text: Column, merged_spans: Column, replacement: str) -> Column:
    """Replace each merged span of the text with ``replacement``. Offsets are in code points."""

    def rebuild_text(chars: Column) -> Column:
        segments = zip_with(
            array_prepend(merged_spans["end"], 0),
            array_append(merged_spans["start"], size(chars)),
            lambda start, end: array_join(F.slice(chars, start + 1, end - start), ""),
        )
        return array_join(segments, replacement)

    return when(size(merged_spans) > 0, let(split(text, ""), rebuild_text)).otherwise(
        text
    )
