"""Identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five groups of 8, 4, 4, 4 and 12 hexadecimal digits joined by hyphens; any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Ids with a short form: uuids as they are usually written, and numbers.
PLAIN_UUID = UUID_PATTERN.replace("A-F", "")
SHORT_NUMBER = r"^[0-9]{0,29}\z"
# Stands before all other ids, which are longer than any short form then.
_OTHER = b" " * 17

# An integer as text: optional white space, optional sign, ASCII digits, optional white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def is_uuid(c: Column | str) -> Column:
    """True when the whole value has the 8-4-4-4-12 hex shape; version bits are not checked."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(UUID_PATTERN)


def packed_id(c: Column | str) -> Column:
    """A text id in bytes, to join large tables on: 16 for a lower-case uuid, half the digits of a number.

    Other ids keep their text behind a prefix. Two ids are equal exactly when their bytes are.
    """
    c = F.col(c) if isinstance(c, str) else c
    even = F.when(F.length(c) % 2 == 1, F.concat(F.lit("f"), c)).otherwise(c)
    return (F.when(c.rlike(PLAIN_UUID), F.unhex(F.replace(c, F.lit("-"), F.lit("")))).when(c.rlike(SHORT_NUMBER), F.unhex(even))
            .otherwise(F.concat(F.lit(_OTHER), c.cast("binary"))))


def unpacked_id(c: Column | str) -> Column:
    """The text of an id from :func:`packed_id`."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.lower(F.hex(c))
    groups = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return (F.when(F.octet_length(c) == 16, F.concat_ws("-", *groups))
            .when(F.octet_length(c) < 16, F.replace(digits, F.lit("f"), F.lit("")))
            .otherwise(F.substring(c, len(_OTHER) + 1, 2**31 - 1).cast("string")))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole integer; ``3.0`` and ``J78`` are not."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(INTEGER_TEXT)
