"""Tokeniser expressions.

A text is lower-cased with the full, locale-independent Unicode mapping and cut
at every maximal run of characters that are not Unicode letters (L*), numbers
(N*) or '_'.  The pieces of 4 or more code points are the words ("tokens").
Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word: Unicode letters, Unicode numbers and the underscore.
WORD_CLASS = r"\p{L}\p{N}_"
SEPARATOR = rf"[^{WORD_CLASS}]+"
# Shortest piece that counts as a word, in code points.
MIN_WORD_LENGTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text: Column | str) -> Column:
    """Non-empty pieces of the lower-cased text, in reading order (array<string>)."""
    return F.filter(F.split(F.lower(_col(text)), SEPARATOR), lambda p: p != "")


def tokens(text: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Words of the lower-cased text (array<string>): pieces of ``min_length`` or more code points.

    Extracting maximal runs of at least ``min_length`` word characters gives the
    same words as splitting and then filtering by length, in one pass.
    """
    pattern = rf"[{WORD_CLASS}]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def is_token(word: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """True when ``word`` is exactly something the tokeniser could emit."""
    w = _col(word)
    return w.rlike(rf"^[{WORD_CLASS}]{{{min_length},}}\z") & (F.lower(w) == w)
