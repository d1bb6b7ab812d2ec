"""Vectorized tokenization of text batches into token IDs, with no per-token Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.batches import lengths_to_offsets, to_ragged_bytes

# Matches runs of a-z, digits and non-ASCII characters. Assumes ASCII letters are lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch's ``WORD_PATTERN`` tokens, flattened and encoded as ``codes`` into ``vocabulary``.

    ``starts`` and ``ends`` are each token's byte offsets in ``content``. ``first_bytes`` and
    ``first_words`` are each text's byte offset and token offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_bytes: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        raw_bytes, offsets = to_ragged_bytes(texts)
        # Append a space to each text so that tokens cannot span text boundaries.
        content = np.frombuffer(
            np.insert(raw_bytes, offsets[1:], ord(" ")).tobytes().lower(), np.uint8
        )
        first_bytes = offsets + np.arange(len(offsets))
        token_mask = (
            (content - ord("a") < 26) | (content - ord("0") < 10) | (content > 0x7F)
        )
        starts, ends = (
            np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(content[token_mask]),
        ]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        codes = tokens.indices.to_numpy()
        first_words = np.searchsorted(starts, first_bytes)
        return cls(
            tokens.dictionary, codes, content, starts, ends, first_bytes, first_words
        )

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``content`` to code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.content & 0xC0 == 0x80)
        text_starts = self.first_bytes[text_indices]
        skipped_bytes = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - skipped_bytes

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.first_words, token_indices, side="right") - 1
