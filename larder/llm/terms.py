"""Extract words and stems from text as features for lexicons and linear classifiers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, lit, split

from larder.llm.batches import to_list_array, map_texts
from larder.llm.columns import with_struct_fields
from larder.llm.words import TokenizedBatch

# A stem is a fixed-length word prefix. It lets a lexicon match unseen inflections.
STEM_LENGTHS = (4, 6)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


def with_terms(docs: DataFrame, vocabulary: Iterable[str] | None = None) -> DataFrame:
    """Add the fields returned by ``extract_terms`` as columns."""
    return with_struct_fields(docs, extract_terms(vocabulary))


def extract_terms(vocabulary: Iterable[str] | None = None) -> Column:
    """Return a struct of ``n_words`` and the distinct ``terms`` of the ``text`` column.

    Terms are lowercased words and their stems, which end in ``*``. If ``vocabulary`` is given, only
    terms in it are returned.
    """
    allowed_terms = (
        None if vocabulary is None else pa.array(sorted(set(vocabulary)), pa.string())
    )

    def extract_batch(texts: pa.Array) -> pa.Array:
        lowered = pa.array(
            [text.decode(errors="replace").lower() for text in texts.to_pylist()]
        )
        words = TokenizedBatch.of(
            pc.replace_substring_regex(lowered, _NON_ASCII_SEPARATOR, " ")
        )
        word_forms = _expand_with_stems(words.vocabulary.cast(pa.string()))
        terms = (
            word_forms.drop_null().unique() if allowed_terms is None else allowed_terms
        )
        codes = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()

        term_codes = codes.reshape(len(STEM_LENGTHS) + 1, len(words.vocabulary))[
            :, words.codes
        ]
        row_indices = np.repeat(np.arange(len(texts)), np.diff(words.first_words))
        pairs = np.sort((row_indices << 32 | term_codes)[term_codes >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        row_terms = to_list_array(
            terms.take(pairs & 0xFFFFFFFF), pairs >> 32, len(texts)
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.first_words), row_terms], ["n_words", "terms"]
        )

    return map_texts(extract_batch, "struct<n_words: long, terms: array<string>>")


def term_array_literal(terms: Iterable[str]) -> Column:
    """Build a constant array of terms, sent to Spark as a single string regardless of its size."""
    return array_remove(split(lit(" ".join(terms)), " "), "")


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, null where a word is too short."""

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "*"
        )
        return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)

    return pa.concat_arrays([words, *map(extract_stems, STEM_LENGTHS)])
