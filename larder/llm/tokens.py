"""Count byte-level BPE tokens using vectorized merges over batches of words.

Each task splits its texts into pre-tokens and stores the distinct ones in a ragged symbol array.
On each iteration, every pre-token merges all occurrences of its lowest-ranked pair. The remaining
symbols are its tokens. No shuffle is needed.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.batches import (
    map_texts,
    lengths_to_offsets,
    to_ragged_bytes,
    sum_segments,
)

# Byte-level pre-tokenization splits text into contractions, words, numbers, punctuation and spaces.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's BPE merges. Symbols 0 to 255 are bytes, and merge r produces symbol 256 + r.

    ``pairs`` holds the sorted keys of all mergeable pairs, and ``merged`` the symbol each produces,
    so the lowest symbol also has the lowest rank. Merges never cross the boundary of a
    ``pre_token`` match, and ``specials`` count as one token each.
    """

    pairs: np.ndarray
    merged: np.ndarray
    pre_token: regex.Pattern
    specials: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        tokenizer = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(tokenizer)
        symbols = {char: byte for byte, char in _bytes_to_unicode().items()}
        keys = []
        for merge in tokenizer["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    "Every merge must make a new token out of two earlier ones"
                )
            keys.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = len(symbols)
        # A sentinel larger than every key keeps searchsorted results in bounds.
        pairs = np.array([*keys, np.iinfo(np.int64).max])
        ranks = np.argsort(pairs)
        specials = tuple(token["content"] for token in tokenizer["added_tokens"])
        return cls(
            pairs[ranks], (ranks + 256).astype(np.int32), _pre_token_pattern(), specials
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each UTF-8 text of a batch."""
        special_pattern = regex.compile(r"\L<specials>", specials=self.specials)
        pre_tokens, lengths, special_counts = [], [], []
        for content in texts.to_pylist():
            text, start = content.decode(errors="replace"), len(pre_tokens)
            has_special = any(token in text for token in self.specials)
            segments = special_pattern.split(text) if has_special else [text]
            for segment in segments:
                pre_tokens += self.pre_token.findall(segment)
            lengths.append(len(pre_tokens) - start)
            special_counts.append(len(segments) - 1)
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        counts = self.count_survivors(*to_ragged_bytes(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        return pa.array(
            sum_segments(counts, lengths_to_offsets(lengths)) + special_counts,
            pa.int64(),
        )

    def count_survivors(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols left in each non-empty byte sequence after applying all merges."""
        symbol_counts = np.diff(offsets)
        active = np.arange(len(symbol_counts))
        symbols = content.astype(np.int32)
        # The result of merging each symbol with the next one in its sequence.
        candidates = self._merge_of(symbols, np.roll(symbols, -1))
        candidates[offsets[1:] - 1] = _NO_MERGE

        while len(active):
            lengths = symbol_counts[active]
            best = np.minimum.reduceat(candidates, offsets[:-1])
            can_merge = best < _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            left_indices = _select_non_overlapping(
                np.flatnonzero(keep_mask & (candidates == np.repeat(best, lengths)))
            )

            symbols[left_indices] = candidates[left_indices]
            keep_mask[left_indices + 1] = False
            symbol_counts[active] -= np.diff(np.searchsorted(left_indices, offsets))
            active = active[can_merge]
            offsets = lengths_to_offsets(symbol_counts[active])

            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            candidates = candidates[keep_indices]
            merged_indices = np.searchsorted(keep_indices, left_indices)
            stale = np.concatenate([merged_indices - 1, merged_indices])
            candidates[stale] = self._merge_of(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
            candidates[offsets[1:] - 1] = _NO_MERGE
        return symbol_counts

    def _merge_of(
        self, left_symbols: np.ndarray, right_symbols: np.ndarray
    ) -> np.ndarray:
        keys = left_symbols.astype(np.int64) << 32 | right_symbols
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NO_MERGE)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, using a byte-level BPE tokenizer file.

    No BOS or EOS token is added. A special token in the text counts as one token. A null or empty
    text has 0 tokens. The file only needs to be readable on the machine that starts the job.
    """
    table = MergeTable.load(tokenizer_path)
    return docs.withColumn("n_tokens", map_texts(table.count_texts, "long"))


@cache
def _pre_token_pattern() -> regex.Pattern:
    """Compile ``PRE_TOKEN_PATTERN`` with the letters and digits that ``tokenizers`` recognizes.

    Its Unicode tables can be older than those of ``regex``. It treats newer characters as
    punctuation, which is detectable because it does not split them from an exclamation mark.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    candidates = regex.findall(r"[\p{L}\p{N}]", all_chars)
    unrecognized = np.array(
        [ord(char) for char in candidates if len(pre_tokenize(f"!{char}")) == 1]
    )
    runs = np.split(unrecognized, np.flatnonzero(np.diff(unrecognized) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
    exclusion = f"--[{ranges}]" if ranges else ""
    # Listing ASCII first avoids the range lookup for most characters.
    classes = {
        "letter": rf"[a-zA-Z[\p{{L}}{exclusion}]]",
        "digit": rf"[0-9[\p{{N}}{exclusion}]]",
    }
    return regex.compile(PRE_TOKEN_PATTERN.format(**classes), regex.VERSION1)


def _select_non_overlapping(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, since pairs overlap (as in ``aaaaa``)."""
    run_starts = np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    return indices[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to tokenizer file characters: visible Latin-1 as is, the rest from U+0100 up."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)).difference(printable))
    remapped = {byte: chr(256 + i) for i, byte in enumerate(non_printable)}
    return {byte: chr(byte) for byte in printable} | remapped


def _require_plain_byte_level(tokenizer: dict) -> None:
    """Raise on unsupported options that would change token counts, rather than ignore them."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
