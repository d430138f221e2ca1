"""Jaccard similarity of two texts, as native Spark column expressions.

Three scorers, all case-insensitive and all built from Spark's array
functions so they run inside whole-stage code generation (no Python UDF):

``word``
    Lower-case, split at every run of characters other than ASCII letters,
    digits and underscore (the JavaScript ``\\W+`` split), *keeping* the empty
    pieces at either end, then compare the sets of pieces.  ``'hello!'`` vs
    ``'hello'`` scores 0.5, and any two texts without ASCII word characters
    (Hindi, emoji) score 1.  NULL counts as the empty text.
``bigram``
    Lower-case, take the set of two-character substrings counted in Unicode
    code points (spaces and punctuation included).  0 when both sets are
    empty, so a text shorter than two characters scores 0 even against itself.
``unicode``
    Like ``word`` but splits at runs of characters that are not Unicode
    letters, marks, digits or underscore, and drops empty pieces; two empty
    sets score 0.  Unrelated non-Latin texts no longer count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.util import ColumnLike, as_col

# Split patterns (Java regular expressions).
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
UNICODE_NON_WORD = r"[^\p{L}\p{M}\p{N}_]+"
# Any two code points, line breaks included.
TWO_CODE_POINTS = r"(?s).."

SCORERS = ("word", "bigram", "unicode")


def normalized(text: ColumnLike) -> Column:
    """NULL becomes the empty text, then lower case."""
    return F.lower(F.coalesce(as_col(text), F.lit("")))


def word_tokens(text: ColumnLike) -> Column:
    """Pieces of the lower-cased text between runs of ASCII non-word characters."""
    return F.split(normalized(text), ASCII_NON_WORD, -1)


def word_set(text: ColumnLike) -> Column:
    """The distinct word tokens in order, as one string: equal exactly where the word score is 1."""
    return F.array_join(F.sort_array(F.array_distinct(word_tokens(text))), " ")


def unicode_tokens(text: ColumnLike) -> Column:
    """Non-empty pieces between runs of characters outside letters, marks, digits, ``_``."""
    return F.array_remove(F.split(normalized(text), UNICODE_NON_WORD, -1), "")


def char_bigrams(text: ColumnLike) -> Column:
    """Distinct two-code-point substrings of the lower-cased text (empty if shorter than 2).

    Two non-overlapping scans -- from the first and from the second code
    point -- together yield every overlapping pair in linear time; the regex
    engine steps over whole code points, so emoji stay intact.
    """
    s = normalized(text)
    from_first = F.regexp_extract_all(s, F.lit(TWO_CODE_POINTS), 0)
    from_second = F.regexp_extract_all(F.substring(s, 2, 2147483647), F.lit(TWO_CODE_POINTS), 0)
    return F.array_union(from_first, from_second)


def set_jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| over two string arrays treated as sets; 0.0 for two empty sets."""
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.coalesce(F.try_divide(inter, union), F.lit(0.0))


_TOKENIZERS = {"word": word_tokens, "bigram": char_bigrams, "unicode": unicode_tokens}


def tokens(text: ColumnLike, scorer: str = "word") -> Column:
    """Token array of ``text`` for one of :data:`SCORERS`."""
    try:
        return _TOKENIZERS[scorer](text)
    except KeyError:
        raise ValueError(f"unknown scorer {scorer!r}; expected one of {SCORERS}") from None


def jaccard(a: ColumnLike, b: ColumnLike, scorer: str = "word") -> Column:
    """Similarity of two text columns under ``scorer`` (never NULL)."""
    return set_jaccard(tokens(a, scorer), tokens(b, scorer))


def word_jaccard(a: ColumnLike, b: ColumnLike) -> Column:
    return jaccard(a, b, "word")


def bigram_jaccard(a: ColumnLike, b: ColumnLike) -> Column:
    return jaccard(a, b, "bigram")


def unicode_jaccard(a: ColumnLike, b: ColumnLike) -> Column:
    return jaccard(a, b, "unicode")


def score_pairs(df, left: str, right: str, scorer: str = "word", output: str = "similarity"):
    """Add ``output`` = the ``scorer`` similarity of columns ``left`` and ``right``."""
    return df.withColumn(output, jaccard(left, right, scorer))


# SQL bodies of the same scorers, for CREATE FUNCTION.  The optimizer inlines
# SQL functions, so calls from SQL compile to the same native expressions.
_SQL_NORM = "lower(coalesce({x}, ''))"
_SQL_BODIES = {
    "word_jaccard": (
        "coalesce(try_divide("
        "CAST(size(array_intersect(split({na}, '[^A-Za-z0-9_]+', -1), split({nb}, '[^A-Za-z0-9_]+', -1))) AS DOUBLE), "
        "CAST(size(array_union(split({na}, '[^A-Za-z0-9_]+', -1), split({nb}, '[^A-Za-z0-9_]+', -1))) AS DOUBLE)), 0.0D)"
    ),
    "bigram_jaccard": (
        "coalesce(try_divide("
        "CAST(size(array_intersect({ga}, {gb})) AS DOUBLE), "
        "CAST(size(array_union({ga}, {gb})) AS DOUBLE)), 0.0D)"
    ),
    "unicode_jaccard": (
        "coalesce(try_divide("
        "CAST(size(array_intersect({ua}, {ub})) AS DOUBLE), "
        "CAST(size(array_union({ua}, {ub})) AS DOUBLE)), 0.0D)"
    ),
}


def _sql_bigrams(x: str) -> str:
    s = _SQL_NORM.format(x=x)
    return (
        f"array_union(regexp_extract_all({s}, '(?s)..', 0), "
        f"regexp_extract_all(substring({s}, 2, 2147483647), '(?s)..', 0))"
    )


def _sql_unicode(x: str) -> str:
    s = _SQL_NORM.format(x=x)
    return f"array_remove(split({s}, r'[^\\p{{L}}\\p{{M}}\\p{{N}}_]+', -1), '')"


def sql_function_body(name: str) -> str:
    """SQL expression over arguments ``a`` and ``b`` for one registered scorer."""
    template = _SQL_BODIES[name]
    return template.format(
        na=_SQL_NORM.format(x="a"), nb=_SQL_NORM.format(x="b"),
        ga=_sql_bigrams("a"), gb=_sql_bigrams("b"),
        ua=_sql_unicode("a"), ub=_sql_unicode("b"),
    )


def register_similarity_functions(spark: SparkSession, database: str | None = None) -> list[str]:
    """Make ``word_jaccard``, ``bigram_jaccard`` and ``unicode_jaccard`` callable from SQL.

    With ``database=None`` they are temporary functions of this session;
    otherwise they are stored persistently in that catalog database.
    Returns the qualified names that were created or replaced.
    """
    created = []
    for name in _SQL_BODIES:
        if database is None:
            qualified, scope = name, "TEMPORARY "
        else:
            qualified, scope = f"{database}.{name}", ""
        spark.sql(
            f"CREATE OR REPLACE {scope}FUNCTION {qualified}(a STRING, b STRING) "
            f"RETURNS DOUBLE RETURN {sql_function_body(name)}"
        )
        created.append(qualified)
    return created
