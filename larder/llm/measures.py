"""What quality rules can measure in a text, as native expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from larder.llm.columns import WORD_PATTERN, array_sum, indices, let

NGRAM_SIZE = 3

_POSITION_BITS = 31


class TextMetrics:
    """The measures of one text. Those given as ``known`` are used instead of being worked out."""

    def __init__(self, text: Column, words: Column, **known: Column) -> None:
        self.text = text
        self.words = words
        vars(self).update(known)

    @cached_property
    def n_words(self) -> Column:
        return size(self.words).cast("long")

    @cached_property
    def word_chars(self) -> Column:
        """Code points in words."""
        return length(array_join(self.words, "")).cast("long")

    @cached_property
    def n_symbols(self) -> Column:
        """Characters that are typical of markup, menus and spam."""
        return self._count("[#*$%&|<>]")

    @cached_property
    def n_capitals(self) -> Column:
        return self._count(r"\p{Lu}")

    @cached_property
    def n_digits(self) -> Column:
        return self._count("[0-9]")

    @cached_property
    def n_garbled(self) -> Column:
        """Control and replacement characters, which wrong decoding leaves behind."""
        return self._count(r"[\x00-\x08\x0E-\x1F\uFFFD]")

    @cached_property
    def n_lines(self) -> Column:
        """Lines that hold a word."""
        return size(self._lines()).cast("long")

    @cached_property
    def n_dup_lines(self) -> Column:
        """Lines that hold a word and equal an earlier line."""
        repeats = let(
            self._lines(), lambda lines: size(lines) - size(array_distinct(lines))
        )
        return repeats.cast("long")

    @cached_property
    def n_repeat_words(self) -> Column:
        """Words inside any occurrence of a three-word phrase that occurs more than once."""

        def words_covered(starts: Column) -> Column:
            def until_next(start: Column, at: Column) -> Column:
                return least(get(starts, at + 1) - start, lit(NGRAM_SIZE))

            return array_sum(transform(starts, until_next))

        return let(sort_array(self._repeated_phrase_starts()), words_covered)

    def _repeated_phrase_starts(self) -> Column:
        """Sorting plain numbers finds the phrases that share a hash; only those are compared."""

        def phrase(start: Column) -> list[Column]:
            return [self.words[start + step] for step in range(NGRAM_SIZE)]

        def hashed(start: Column) -> Column:
            return shiftleft(xxhash64(*phrase(start)), _POSITION_BITS) + start

        def spelled(entry: Column) -> Column:
            start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
            return struct(
                concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
            )

        entries = transform(indices(size(self.words) - NGRAM_SIZE + 1), hashed)
        suspects = _find_entries_with_duplicate_keys(
            entries, lambda entry: shiftright(entry, _POSITION_BITS)
        )
        return _find_entries_with_duplicate_keys(
            transform(suspects, spelled), lambda each: each["phrase"]
        )["start"]

    def _count(self, pattern: str) -> Column:
        return regexp_count(self.text, lit(pattern)).cast("long")

    def _lines(self) -> Column:
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another one has too. Entries must sort by their key first."""

    def like_a_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (key(entry) == key(get(ordered, at - 1)))
            | (key(entry) == key(get(ordered, at + 1))),
        )

    return let(sort_array(entries), like_a_neighbour)
