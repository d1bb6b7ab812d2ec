import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.decontamination import decontaminate, find_contamination
from larder.llm.fm_index import PADDING, FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    collect_sorted,
    generate_text,
)

WORD_PATTERN = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")


def tokenize(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def expected_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    words = tokenize(text)
    spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    hit_positions = set()
    covered_offsets = set()
    item_ids = set()
    for item_id, item_text in items:
        tokens = tokenize(item_text)
        width = min(window, len(tokens))
        ngrams = {
            tuple(tokens[i : i + width])
            for i in range(len(tokens) - width + 1)
            if tokens
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                covered_offsets.update(range(spans[i][0], spans[i + width - 1][1]))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(covered_offsets),
        sorted(map(str, item_ids - {None})),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 5), max_size=200))
def test_fm_index_locates_all_occurrences(symbols):
    text = [*symbols, 0]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )

    patterns = [
        [a, b, a][:n] for a in set(symbols) for b in set(symbols) for n in (1, 2, 3)
    ]
    padded = np.array([[PADDING] * (3 - len(p)) + p for p in patterns], int).reshape(
        -1, 3
    )
    index = FmIndex(np.array(symbols))
    matches = {
        pattern_id: sorted(index.locate(np.arange(start, end)))
        for pattern_id, start, end in zip(*index.search(padded))
    }
    for pattern_id, pattern in enumerate(patterns):
        starts = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert matches.get(pattern_id, []) == starts


@pytest.mark.parametrize("window, block_bytes", [(10, 1 << 20), (4, 600)])
def test_hits_match_brute_force_search_for_single_and_multiple_blocks(
    spark, window, block_bytes
):
    rng = random.Random(window)

    def make_random_text(num_words: int) -> str:
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice(["a", "A", "É", "😀7"]) + rng.choice(separators)
            for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randrange(3, 15))) for item_id in range(25)]
    items += [(3, "ONE two"), (None, "école"), (30, None), (31, "?!"), (32, "x " * 12)]
    texts = [
        *(make_random_text(rng.randrange(40)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "x " * 5000,
    ]
    docs = documents(spark, texts).coalesce(2)
    actual_df = find_contamination(docs, benchmark(spark, items), window, block_bytes)
    for row, text in zip(collect_sorted(actual_df), texts):
        covered_offsets = [
            offset for span in row.removal_spans for offset in range(*span)
        ]
        assert (
            row.n_words,
            row.n_hit,
            covered_offsets,
            row.item_ids,
        ) == expected_contamination(text, items, window)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["one two", None, "three four"]).coalesce(1)
    actual_df = find_contamination(docs, benchmark(spark, [(1, "two three")]))
    assert [row.n_hit for row in actual_df.collect()] == [0, 0, 0]


def test_empty_benchmark_produces_no_hits(spark):
    [row] = find_contamination(
        documents(spark, ["one two"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.removal_spans, row.item_ids) == (2, 0, [], [])


def test_removes_contaminated_passage_at_end_of_long_document(spark):
    leak = generate_text(1, 30)
    body = generate_text(2, 400_000)
    texts = [f"😀 {body} {leak.upper()}. End", f"Only {leak}", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts).coalesce(1)
    items = benchmark(spark, [(1, leak)])
    cleaned = collect_sorted(decontaminate(docs, items))
    assert [row.text for row in cleaned] == [f"😀 {body} \n. End", *EDGE_CASE_TEXTS]
    assert cleaned[0].n_chars == len(cleaned[0].text)
    assert [
        row.text for row in collect_sorted(decontaminate(docs, items, max_hit_share=0))
    ] == EDGE_CASE_TEXTS
