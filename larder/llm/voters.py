"""Keyword and regex labeling functions (LFs) for weakly supervised toxicity detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_intersect, arrays_overlap, size, when

from larder.llm.columns import array_sum, let, text_or_empty
from larder.llm.terms import term_array_literal


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires if a text contains one of ``terms`` and matches ``pattern``, if given."""

    name: str
    terms: Sequence[str]
    pattern: str | None = None

    def fires(self, text_terms: Column) -> Column:
        """Return whether this LF fires on the ``text`` column.

        ``text_terms`` must include all of this LF's terms that occur in the text.
        """
        has_term = arrays_overlap(text_terms, term_array_literal(self.terms))
        return (
            has_term & text_or_empty().rlike(self.pattern) if self.pattern else has_term
        )


def _keyword_lf(name: str, keywords: str) -> LabelingFunction:
    return LabelingFunction(name, keywords.split())


def _regex_lf(name: str, keywords: str, pattern: str) -> LabelingFunction:
    """Build an LF whose regex is only evaluated on texts that contain one of the keywords."""
    return LabelingFunction(name, keywords.split(), rf"(?iU)\b(?:{pattern})\b")


# Common abusive words and phrases, grouped by category and language.
MANUAL_LABELING_FUNCTIONS = (
    _keyword_lf(
        "stupidity", "idiot idiots stupid moron morons imbecile dumbass dimwit cretin"
    ),
    _keyword_lf(
        "contempt", "loser losers pathetic worthless clown clowns jerk lowlife"
    ),
    _keyword_lf("disgust", "disgusting scum scumbag trash vermin filth vile"),
    _keyword_lf("profanity", "fuck fucking fucker shit bullshit asshole bitch bastard"),
    _keyword_lf(
        "german", "arschloch dummkopf trottel vollidiot abschaum versager mistkerl"
    ),
    _keyword_lf("french", "connard connasse abruti crétin imbécile salaud ordure"),
    _keyword_lf("spanish", "idiota imbécil estúpido gilipollas pendejo cabrón escoria"),
    _regex_lf(
        "name_calling",
        "you",
        r"you(?:['’]re| are)? (?:so |such )?(?:an? )?(?:idiot|moron|loser|fool|dumb|ugly|useless)",
    ),
    _regex_lf(
        "threat", "kill hurt beat", r"(?:will|ll|gonna|going to) (?:kill|hurt|beat) you"
    ),
    _regex_lf(
        "death_wish", "die yourself dead", "(?:go|hope you) die|kill yourself|drop dead"
    ),
    _regex_lf(
        "silencing", "shut lost hell", "shut (?:up|your mouth)|get lost|go to hell"
    ),
    _regex_lf("rejection", "you", "(?:nobody|no one) (?:likes|wants) you|hates? you"),
)


def ballot(lfs: Sequence[LabelingFunction], text_terms: Column) -> Column:
    """Encode the votes on the ``text`` column as a bitmask: bit i is set if LF i fires."""

    def encode_votes(matched_terms: Column) -> Column:
        votes = (
            lf.fires(matched_terms).cast("long") * 2**bit for bit, lf in enumerate(lfs)
        )
        return when(size(matched_terms) > 0, array_sum(array(*votes))).otherwise(0)

    return let(
        array_intersect(text_terms, term_array_literal(get_trigger_terms(lfs))),
        encode_votes,
    )


def get_trigger_terms(lfs: Sequence[LabelingFunction]) -> list[str]:
    """Return all terms that can trigger any of the labeling functions."""
    return [term for lf in lfs for term in lf.terms]
