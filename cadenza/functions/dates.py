"""Date parsing and calendar attributes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import clean_lower

# Spanish weekday names, Sunday first (Spark's dayofweek gives 1 for Sunday).
WEEKDAYS_ES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Strict ISO 'yyyy-mm-dd' calendar date after lower-casing and stripping; else null."""
    v = clean_lower(c)
    shaped = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(v, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(v, "yyyy-MM-dd"))


def parse_signup_timestamp(c, fallback) -> Column:
    """'yyyy-mm-dd hh:mm:ss' or ISO 8601 (with 'T', fraction, zone) as a UTC wall time.

    Missing or unparsable values give ``fallback``.
    """
    v = F.trim(_col(c))
    plain = F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss"))
    iso_shape = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
    iso = F.when(iso_shape, F.try_to_timestamp(v))
    zoned = v.rlike(r":[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    iso = F.when(zoned, F.to_utc_timestamp(iso, F.current_timezone())).otherwise(iso)
    parsed = F.coalesce(plain, iso).cast("timestamp_ntz")
    return F.coalesce(parsed, _col(fallback).cast("timestamp_ntz"))


def age_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of``, minus one before the birthday.

    Compares (month, day) pairs, so someone born on 29 February is still 22 on
    28 February of the year they turn 23.
    """
    b, a = _col(birth), _col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def weekday_es(d) -> Column:
    """Spanish weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_ES])
    return F.element_at(names, F.dayofweek(_col(d)))


def calendar_attributes(d) -> list[Column]:
    """dia, mes, trimestre, anio and dia_semana of a date column."""
    d = _col(d)
    return [
        F.dayofmonth(d).alias("dia"),
        F.month(d).alias("mes"),
        F.quarter(d).alias("trimestre"),
        F.year(d).alias("anio"),
        weekday_es(d).alias("dia_semana"),
    ]


def time_id(ts) -> Column:
    """The per-second time key: UTC wall time as the number yyyyMMddHHmmss."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss").cast("long")
