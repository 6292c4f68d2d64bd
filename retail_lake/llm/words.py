"""What counts as a word: a run of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow batch as UTF-8, NULL as empty; ``bytes.split()`` then gives the words."""
    return (text.as_py() or b"" for text in texts.cast(pa.binary()))
