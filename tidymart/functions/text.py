"""Text repair: null tokens, character stripping and numeric extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value", compared case-insensitively and untrimmed.
NULL_TOKENS = ("null", "none", "nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the text equals a null token in any case; spaces are not trimmed."""
    return F.lower(_col(c)).isin(*tokens)


def nullify_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL in place of a null token; every other value, ``N/A`` and ``''`` included, stays."""
    c = _col(c)
    return F.when(is_null_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def strip_characters(c: Column | str, characters: str = "?.") -> Column:
    """Delete every occurrence of each given character (card numbers such as ``??4971.85``)."""
    return F.translate(_col(c), characters, "")


def keep_numeric(c: Column | str, keep_sign: bool = False) -> Column:
    """Keep ASCII digits and dots (and minus signs with ``keep_sign``); empty becomes NULL.

    Without ``keep_sign`` a minus sign is lost, so ``-0.1276`` reads ``0.1276`` and ``3n9``
    reads ``39``: this matches the published cleaning rule for coordinates and staff counts.
    """
    pattern = "[^0-9.\\-]" if keep_sign else "[^0-9.]"
    stripped = F.regexp_replace(_col(c), pattern, "")
    return F.nullif(stripped, F.lit(""))
