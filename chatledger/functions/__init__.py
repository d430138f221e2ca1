"""Column expressions: dashboard weeks, elapsed time and text similarity."""

from chatledger.functions.similarity import (
    SCORERS,
    bigram_jaccard,
    char_bigrams,
    jaccard,
    register_similarity_functions,
    score_pairs,
    tokens,
    unicode_jaccard,
    unicode_tokens,
    word_jaccard,
    word_tokens,
)
from chatledger.functions.timeparts import (
    monday_week_number,
    seconds_between,
    week_key,
    week_label,
    whole_units_between,
)

__all__ = [
    "SCORERS",
    "bigram_jaccard",
    "char_bigrams",
    "jaccard",
    "monday_week_number",
    "register_similarity_functions",
    "score_pairs",
    "seconds_between",
    "tokens",
    "unicode_jaccard",
    "unicode_tokens",
    "week_key",
    "week_label",
    "whole_units_between",
    "word_jaccard",
    "word_tokens",
]
