"""Business rules as named boolean columns.

A rule set is an ordered ``dict`` from rule name to condition. A NULL
condition counts as a failure everywhere (``holds``), so a row with a missing
value is rejected and the rule is named in its reason instead of the row
silently vanishing from both sides of a split.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_lake.functions.text import REGIONS

Rules = Mapping[str, Column]

# Reason codes used by the quarantine, as the business reports them.
WEATHER_INVALID = "clima_invalido"
WEATHER_NOT_FOUND = "clima_nao_encontrado"
REVENUE_NOT_POSITIVE = "receita_negativa_ou_zero"
REGION_MISSING = "regiao_vazia"
UNKNOWN_REASON = "motivo_desconhecido"


def _as_of(as_of: _dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def sales_rules(as_of: _dt.date | str | Column | None = None,
                regions: Sequence[str] = REGIONS) -> dict[str, Column]:
    """The five sales rules, in reporting order."""
    return {
        "valor_positivo": F.col("amount") > 0,
        "quantidade_valida": F.col("quantity").between(1, 100),
        "cliente_informado": F.col("customer_id").isNotNull(),
        "data_nao_futura": F.col("sale_date") <= _as_of(as_of),
        "regiao_conhecida": F.col("region").isin(list(regions)),
    }


def weather_rules(regions: Sequence[str] = REGIONS) -> dict[str, Column]:
    """Weather readings: temperature present, rain not negative, humidity 0..100, known region."""
    return {
        "temperatura_informada": F.col("avg_temp").isNotNull(),
        "chuva_valida": F.col("rain_mm") >= 0,
        "umidade_valida": F.col("humidity_pct").between(0, 100),
        "regiao_conhecida": F.col("region").isin(list(regions)),
    }


def vendor_rules() -> dict[str, Column]:
    """Vendor revenue reports: positive revenue and a region."""
    return {
        "receita_positiva": F.col("revenue") > 0,
        "regiao_informada": F.col("region").isNotNull(),
    }


def holds(condition: Column) -> Column:
    """True only when the condition is true; NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def all_hold(rules: Rules) -> Column:
    return reduce(lambda a, b: a & b, (holds(c) for c in rules.values()), F.lit(True))


def failed_rules(rules: Rules, sep: str = "; ") -> Column:
    """Names of every failed rule, in rule order, joined by ``sep`` (empty when all hold)."""
    return F.concat_ws(sep, *[F.when(~holds(c), F.lit(name)) for name, c in rules.items()])


def first_failure(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """Reason of the first case whose condition is true; ``default`` otherwise."""
    out = None
    for cond, reason in cases:
        out = F.when(holds(cond), F.lit(reason)) if out is None else out.when(holds(cond), F.lit(reason))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
