import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.tokens import MergeTable, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

FRAGMENTS = st.sampled_from(
    [
        "a",
        "aa",
        " ",
        "\n",
        "\t",
        "'s",
        "'LL",
        "0",
        "=",
        "-",
        "é",
        "the",
        "<|endoftext|>",
        "<|",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(exclude_categories=["Cs"])).map("".join)


@pytest.fixture(scope="module")
def expected_counts(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def merges(tokenizer_path):
    return MergeTable.load(tokenizer_path)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_batch_counts_match_reference_tokenizer(merges, expected_counts, texts):
    batch = pa.array([text.encode() for text in texts])
    assert merges.count_texts(batch).to_pylist() == expected_counts(texts)


def test_pretokenization_matches_reference_for_all_letters_and_digits(
    merges, expected_counts
):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A character classified as a symbol is grouped with the apostrophe, producing an extra token.
    texts = [
        "'s ".join(characters[start : start + 500]) + "'s"
        for start in range(0, len(characters), 500)
    ]
    batch = pa.array([text.encode() for text in texts])
    assert merges.count_texts(batch).to_pylist() == expected_counts(texts)


def test_counts_tokens_in_edge_case_and_long_texts(
    spark, tokenizer_path, expected_counts
):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    character_runs = [
        character * length for character in "a=0 \n" for length in (2, 3, 5, 33, 1001)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *character_runs,
        long_word,
        "a <|endoftext|> b",
        generate_text(0, 400_000),
        "last",
    ]
    rows = collect_sorted(
        count_tokens(documents(spark, texts).coalesce(1), tokenizer_path)
    )
    assert [row.n_tokens for row in rows] == expected_counts(texts)


def test_rejects_non_byte_level_tokenizer(tokenizer_path, tmp_path):
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    (tmp_path / "other.json").write_text(
        tokenizer_json.replace("ByteLevel", "Metaspace"), "utf-8"
    )
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(str(tmp_path / "other.json"))
