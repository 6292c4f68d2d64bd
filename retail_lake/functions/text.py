"""Name normalisation and keyword classification."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five sales regions, spelled as the business spells them.
REGIONS = ("Sudeste", "Sul", "Nordeste", "Norte", "Centro-Oeste")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip ASCII spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def plain_region(c: Column | str) -> Column:
    """Lower-case, trim spaces, capitalise each space-separated word.

    Hyphenated names keep a lower-case second part (``CENTRO-OESTE`` gives
    ``Centro-oeste``), which is why ``canonical_region`` exists.
    """
    return F.initcap(F.lower(trim_spaces(c)))


def canonical_region(c: Column | str, vocabulary: Sequence[str] = REGIONS) -> Column:
    """The vocabulary spelling matching the text case-insensitively, else ``plain_region``."""
    key = F.lower(trim_spaces(c))
    out = None
    for value in vocabulary:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(plain_region(c)) if out is not None else plain_region(c)


def classify(c: Column | str, rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Label of the first regex (case-insensitive, matched anywhere) that hits, else ``default``."""
    c = _col(c)
    out = None
    for pattern, label in rules:
        cond = c.rlike(f"(?i){pattern}")
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def group_values(c: Column | str, groups: Mapping[str, Iterable[str]], default: str) -> Column:
    """Label of the group whose value set holds the value, else ``default``."""
    c = _col(c)
    out = None
    for label, values in groups.items():
        cond = c.isin(list(values))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
