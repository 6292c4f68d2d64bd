"""Typing of raw feed text.

Every parser returns NULL instead of failing, so a malformed value becomes a
data-quality finding (the row is quarantined) rather than a job failure. The
text is gated by a pattern first because Spark's casts are more lenient than
the feeds' format rules (they trim blanks and accept ``1-5``-style dates). The
patterns end in ``\\z`` (end of input), not ``$``, which would also accept a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: digits with an optional sign, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Dot-decimal text: digits with an optional sign and an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ISO-8601 local date-time: date, 'T', hours and minutes, optional seconds and fraction.
LOCAL_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer from text; anything but optionally signed digits (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Dot-decimal text as ``DECIMAL(precision, scale)``; comma decimals and junk are NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of a real calendar day, else NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_local_datetime_utc(c: Column | str) -> Column:
    """ISO-8601 local date-time read as UTC, to the microsecond; invalid text is NULL.

    The text gets an explicit ``Z`` offset before parsing, so the instant does
    not depend on the session time zone.
    """
    c = _col(c)
    padded = F.when(c.rlike(r"T[0-9]{2}:[0-9]{2}\z"), F.concat(c, F.lit(":00"))).otherwise(c)
    parsed = F.try_to_timestamp(F.concat(padded, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(c.rlike(LOCAL_DATETIME_TEXT), parsed)
