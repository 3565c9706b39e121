"""Banding rules as ``when`` chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Life-stage bands by age in whole years, inclusive bounds.
LIFE_STAGE_BANDS = [
    (0, 12, "Niño"),
    (13, 17, "Adolescente"),
    (18, 24, "Joven"),
    (25, 34, "Adulto Joven"),
    (35, 44, "Adulto"),
    (45, 54, "Adulto Maduro"),
    (55, 64, "Adulto Mayor"),
    (65, 120, "Tercera Edad"),
]
UNKNOWN = "Desconocido"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age) -> Column:
    """Life-stage band of an age; anything outside 0-120 or null is 'Desconocido'."""
    a = _col(age)
    expr = None
    for lo, hi, name in LIFE_STAGE_BANDS:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(UNKNOWN)


def marketing_age_band(age) -> Column:
    """'Menor de edad' under 18, then '18-24', '25-34' and '35+'; null is 'Desconocido'."""
    a = _col(age)
    return (F.when(a.isNull(), UNKNOWN)
            .when(a < 18, "Menor de edad")
            .when(a <= 24, "18-24")
            .when(a <= 34, "25-34")
            .otherwise("35+"))


def marketing_action(score) -> Column:
    """Budget action for a retention score (both thresholds exclusive)."""
    s = _col(score)
    return (F.when(s < 0.3, "SUSPENDER GASTO (Score < 0.3)")
            .when(s > 0.7, "INVERTIR PRESUPUESTO (Score > 0.7)")
            .otherwise("Monitorear / Neutro"))
