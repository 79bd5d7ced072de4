"""Tokenisers for short texts, built from Spark's regular-expression functions.

Patterns use Java's ``(?U)`` flag so ``\\s`` and ``\\p{P}`` follow Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"(?U)\s+"


def split_words(text: Column) -> Column:
    """Array of the non-empty white-space separated tokens of a text."""
    return F.filter(F.split(text, WHITESPACE), lambda t: t != F.lit(""))


def normalized_words(text: Column) -> Column:
    """Commas, full stops and hyphens become spaces; lower-case; split."""
    return split_words(F.lower(F.translate(text, ",.-", "   ")))


def strip_punctuation(token: Column) -> Column:
    """Remove Unicode punctuation from both ends of a token."""
    return F.regexp_replace(token, r"(?U)^\p{P}+|\p{P}+$", "")


def keywords(text: Column, min_length: int = 4) -> Column:
    """Lower-cased tokens stripped of edge punctuation, at least ``min_length`` long."""
    stripped = F.transform(split_words(F.lower(text)), strip_punctuation)
    return F.filter(stripped, lambda t: F.length(t) >= min_length)


def hashtags(text: Column) -> Column:
    """Lower-cased tokens starting with ``#``, kept whole."""
    return F.filter(F.transform(split_words(text), F.lower),
                    lambda t: t.startswith("#"))


INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def integer_tokens(text: Column) -> Column:
    """Tokens that are entirely an optionally signed decimal integer, as decimal(38,0)."""
    ints = F.filter(split_words(text), lambda t: t.rlike(INTEGER_TOKEN))
    return F.transform(ints, lambda t: t.try_cast("decimal(38,0)"))
