"""Text cleaning as column expressions: coercion, case, tokens, stop words.

Everything here is a built-in Spark expression evaluated inside the JVM, so
note cleaning runs as a projection with no Python workers and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedside.presets import STOP_WORDS

# A token is a maximal run of Unicode letters, Unicode numbers and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: str | Column, lowercase: bool = False, null_as: str = "") -> Column:
    """Coerce a cell to text, replacing NULL by ``null_as``, and optionally lower-case it."""
    out = F.coalesce(_col(text).cast("string"), F.lit(null_as))
    return F.lower(out) if lowercase else out


def tokenize(text: str | Column) -> Column:
    """Split text into tokens; punctuation, spaces and symbols separate tokens."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def remove_stopwords(tokens: str | Column, words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop tokens exactly equal to a stop word, keeping order and repeats."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def clean_tokens(text: str | Column, lowercase: bool, words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokens of a note with stop words removed; NULL text gives an empty list."""
    return remove_stopwords(tokenize(normalize_text(text, lowercase=lowercase)), words)


def clean_text(text: str | Column, lowercase: bool, words: Sequence[str] = STOP_WORDS) -> Column:
    """Cleaned tokens joined by single spaces."""
    return F.array_join(clean_tokens(text, lowercase, words), " ")


def long_terms(clean: str | Column, min_chars: int = 2) -> Column:
    """Terms of a cleaned text for TF-IDF: lower-cased tokens of at least ``min_chars`` characters."""
    return F.filter(tokenize(F.lower(_col(clean))), lambda t: F.length(t) >= min_chars)
