"""UK phone numbers: validation against the UK number grammar and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How many digits stand together in the numbers after the prefix.
DIGIT_GROUPS = ((5, 4), (5, 5), (4, 5), (4, 3, 3), (3, 3, 3), (3, 3, 4), (2, 4, 4))


def _uk_phone_pattern() -> str:
    """A prefix, a number and an optional extension, over the whole value.

    Parts may be set apart by one space or hyphen. The national prefix is ``0`` and the
    international one ``+44``, ``0044`` or ``01144`` with an optional ``0`` after it; they
    and the first digits may stand in parentheses. An extension has 3 or 4 digits.
    """
    gap = r"[\s-]?"
    abroad = rf"(\+|(00|011)\)?{gap}\(?)44\)?{gap}(\(?0\)?{gap})?"
    numbers = "|".join(rf"\d{{{first}}}\)?" + "".join(rf"{gap}\d{{{n}}}" for n in others)
                       for first, *others in DIGIT_GROUPS)
    return rf"^\(?({abroad}|0)({numbers})({gap}(x|ext\.?|#)\d{{3,4}})?\z"


UK_PHONE_PATTERN = _uk_phone_pattern()


def is_uk_phone(c: Column | str, pattern: str = UK_PHONE_PATTERN) -> Column:
    """True when the whole value fits the grammar; NULL for a NULL value."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(pattern)


def validate_uk_phone(c: Column | str, pattern: str = UK_PHONE_PATTERN) -> Column:
    """The value when it fits the UK grammar, else NULL; the row itself is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_uk_phone(c, pattern), c)


def normalise_phone(c: Column | str, canonical: bool = False) -> Column:
    """Turn ``+440``, else ``+44``, into ``0`` and delete parentheses, hyphens and spaces.

    By default ``+44(0)20 ...`` keeps both zeros (``0020...``) and ``0044`` prefixes stay,
    which is what the published load stores. ``canonical=True`` gives one leading zero
    for every international form.
    """
    c = F.col(c) if isinstance(c, str) else c
    if canonical:
        c = F.regexp_replace(c, r"^\(?(?:\+|00|011)\)?[\s-]?\(?44\)?[\s-]?(?:\(?0\)?[\s-]?)?", "0")
    out = F.regexp_replace(c, r"\+440", "0")
    out = F.regexp_replace(out, r"\+44", "0")
    return F.translate(out, "()- ", "")
