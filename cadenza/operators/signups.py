"""Cleaning of raw sign-ups: strict birthdates, ages and bands, text normalisation,
quarantine of unusable rows, membership assignment and the user upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.bands import UNKNOWN, age_band, marketing_age_band
from cadenza.functions.dates import age_years, parse_iso_date, parse_signup_timestamp
from cadenza.functions.hashing import coin
from cadenza.functions.text import clean_lower, fold_accents, is_blank
from cadenza.operators import geography

RAW_COLUMNS = ["cognito_id", "email", "username", "birthdate", "country", "state", "created_at"]
MEMBERSHIP_SEED = 42


def signup_ages(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Per distinct birthdate value: parsed date, age (0-120 or null) and both bands."""
    values = raw.select("birthdate").distinct()
    born = parse_iso_date("birthdate")
    age = age_years(born, F.lit(as_of))
    valid_age = F.when(born.isNotNull() & (age >= 0) & (age <= 120), age)
    return values.select(
        "birthdate", born.alias("fecha_nacimiento"), valid_age.alias("edad"),
        age_band(valid_age).alias("rango_edad"),
        F.when(valid_age.isNull(), F.lit(UNKNOWN)).otherwise(
            marketing_age_band(valid_age)).alias("rango_marketing"))


def text_clean(raw: DataFrame) -> DataFrame:
    """(campo, valor) for non-null country and state values, lower-cased/stripped
    (limpio) and accent-folded (plegado)."""
    pairs = raw.select(F.explode(F.array(
        F.struct(F.lit("country").alias("campo"), F.col("country").alias("valor")),
        F.struct(F.lit("state").alias("campo"), F.col("state").alias("valor")))).alias("p"))
    distinct = pairs.select("p.*").where(F.col("valor").isNotNull()).distinct()
    return distinct.select("campo", "valor", clean_lower("valor").alias("limpio"),
                           fold_accents("valor").alias("plegado"))


def rejection_reason() -> F.Column:
    return (F.when(is_blank("cognito_id"), F.lit("id_faltante"))
            .when(parse_iso_date("birthdate").isNull(), F.lit("fecha_nacimiento_invalida")))


def signup_rejects(raw: DataFrame) -> DataFrame:
    """Rows the cleaning job cannot accept, unchanged, with the reason."""
    return (raw.select(*RAW_COLUMNS, rejection_reason().alias("motivo"))
            .where(F.col("motivo").isNotNull()))


def membership(ids: F.Column, seed: int = MEMBERSHIP_SEED) -> F.Column:
    """'normal' or 'premium', about half each, fixed by (seed, id)."""
    return coin(ids, seed, "normal", "premium")


def membership_assignment(raw: DataFrame, seed: int = MEMBERSHIP_SEED) -> DataFrame:
    ids = raw.select(clean_lower("cognito_id").alias("id_usuario")).distinct()
    return ids.select("id_usuario", membership(F.col("id_usuario"), seed).alias("tipo_membresia"))


def clean_rows(raw: DataFrame, catalog: DataFrame, as_of: dt.datetime,
               seed: int = MEMBERSHIP_SEED) -> DataFrame:
    """Every accepted raw row (repeats included) in clean form with resolved geography."""
    accepted = raw.where(rejection_reason().isNull())
    geo = geography.resolve_geography(accepted, catalog)
    born = parse_iso_date("birthdate")
    age = age_years(born, F.lit(as_of.date()))
    cleaned = accepted.select(
        clean_lower("cognito_id").alias("id_usuario"),
        clean_lower("username").alias("nombre"),
        age.alias("edad"),
        age_band(age).alias("rango_edad"),
        parse_signup_timestamp("created_at", F.lit(as_of)).alias("created_at"),
        "country", "state")
    joined = cleaned.join(geo, cleaned["country"].eqNullSafe(geo["country"])
                          & cleaned["state"].eqNullSafe(geo["state"]), "left")
    return joined.select(
        "id_usuario", "nombre", "edad", "rango_edad",
        membership(F.col("id_usuario"), seed).alias("tipo_membresia"),
        "created_at", "continente", "pais", "estado")


def one_version_per_id(rows: DataFrame) -> DataFrame:
    """Keep one arbitrary-but-fixed version per id (partial aggregation, skew-safe)."""
    others = [c for c in rows.columns if c != "id_usuario"]
    return (rows.groupBy("id_usuario").agg(F.min(F.struct(*others)).alias("v"))
            .select("id_usuario", "v.*"))


def conform_users(rows: DataFrame, ubicacion: DataFrame) -> DataFrame:
    """The seven user columns with the smallest location id of the resolved triple;
    rows whose triple is not a known location are dropped."""
    loc = (ubicacion.groupBy("continente", "pais", "estado")
           .agg(F.min("id_ubicacion").alias("id_ubicacion")))
    joined = rows.join(loc, ["continente", "pais", "estado"])
    return joined.select("id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia",
                         "created_at", "id_ubicacion")


def upsert_users(existing: DataFrame, raw: DataFrame, as_of: dt.date,
                 new_membership: str = "Gratuito") -> DataFrame:
    """Merge a raw batch into the user table.

    Known users get name, age and band from the batch (even when null) and keep
    their membership; new users get ``new_membership``. A full outer join with a
    presence flag keeps incoming nulls distinguishable from absent rows. Ages follow from the
    birthdate even where they are negative or above 120.
    """
    born = parse_iso_date("birthdate")
    age = age_years(born, F.lit(as_of))
    incoming = raw.select(
        clean_lower("cognito_id").alias("id_usuario"),
        clean_lower("username").alias("nombre"),
        F.when(born.isNull(), F.lit(0)).otherwise(age).alias("edad"),
        F.when(born.isNull(), F.lit(UNKNOWN)).otherwise(
            marketing_age_band(age)).alias("rango_edad"))
    incoming = one_version_per_id(incoming).withColumn("_in", F.lit(True))
    ex = existing.select("id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia",
                         F.lit(True).alias("_ex"))
    joined = ex.alias("e").join(incoming.alias("i"), "id_usuario", "full_outer")
    came = F.col("i._in").isNotNull()
    return joined.select(
        "id_usuario",
        F.when(came, F.col("i.nombre")).otherwise(F.col("e.nombre")).alias("nombre"),
        F.when(came, F.col("i.edad")).otherwise(F.col("e.edad")).cast("int").alias("edad"),
        F.when(came, F.col("i.rango_edad")).otherwise(F.col("e.rango_edad")).alias("rango_edad"),
        F.when(F.col("e._ex").isNotNull(), F.col("e.tipo_membresia"))
         .otherwise(F.lit(new_membership)).alias("tipo_membresia"))
