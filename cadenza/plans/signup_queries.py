"""Sign-up jobs over one table folder: the clean-and-load job and its parts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import geography, keys, signups
from cadenza.plans.warehouse import Warehouse
from cadenza.session import fresh_dir
from cadenza.sources.tables import SourceTables

# Default processing time of a sign-up batch.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
USER_COLUMNS = ["id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia", "created_at",
                "id_ubicacion"]


def _src(spark, base_dir) -> SourceTables:
    return SourceTables(spark, base_dir)


def signup_ages(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()
                ) -> DataFrame:
    return signups.signup_ages(_src(spark, base_dir).usuarios, as_of)


def signup_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return signups.text_clean(_src(spark, base_dir).usuarios)


def signup_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return signups.signup_rejects(_src(spark, base_dir).usuarios)


def fuzzy_country_match(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return geography.match_countries(s.usuarios, s.catalogo_geo)


def fuzzy_state_match(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    countries = geography.match_countries(s.usuarios, s.catalogo_geo)
    return geography.match_states(s.usuarios, countries, s.catalogo_geo)


def continent_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return geography.continent_lookup(s.usuarios, s.catalogo_geo)


def market_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return geography.market_regions(_src(spark, base_dir).usuarios)


def membership_assignment(spark: SparkSession, base_dir: str,
                          seed: int = signups.MEMBERSHIP_SEED) -> DataFrame:
    return signups.membership_assignment(_src(spark, base_dir).usuarios, seed)


def user_conform(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
                 ) -> DataFrame:
    s = _src(spark, base_dir)
    rows = signups.clean_rows(s.usuarios, s.catalogo_geo, as_of)
    return signups.conform_users(rows, s.ubicacion)


def user_upsert(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF.date(),
                out_dir: str | None = None) -> DataFrame:
    """Merge the raw batch into the user table and write the merged table."""
    s = _src(spark, base_dir)
    merged = signups.upsert_users(s.usuario, s.usuarios, as_of)
    path = f"{out_dir or fresh_dir(spark, 'user-upsert')}/usuario"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clean_signups_load(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Clean a raw sign-up batch and load the users that are new.

    Writes, under ``out_dir``: the quarantine of rejected rows, the location triples
    missing from ``ubicacion`` (new ids above the current largest) and the new users
    with their location id. Users and locations already loaded, from the source
    tables or earlier committed runs into the same ``out_dir``, are never added again.
    """
    s = _src(spark, base_dir)
    store = Warehouse(spark, out_dir or fresh_dir(spark, "signups"))
    attempt = uuid.uuid4().hex

    rejects = signups.signup_rejects(s.usuarios)
    store.write(rejects, "usuarios_rechazados", attempt)

    known_users = s.usuario.select("id_usuario")
    loaded = store.read("usuario")
    if loaded is not None:
        known_users = known_users.unionByName(loaded.select("id_usuario"))
    rows = signups.clean_rows(s.usuarios, s.catalogo_geo, as_of)
    new_users = signups.one_version_per_id(
        rows.join(known_users, "id_usuario", "left_anti"))

    locations = s.ubicacion
    loaded_loc = store.read("ubicacion")
    if loaded_loc is not None:
        locations = locations.unionByName(loaded_loc.select(*locations.columns))
    new_loc = keys.insert_missing(locations, new_users.select("continente", "pais", "estado"),
                                  ["continente", "pais", "estado"], "id_ubicacion")
    store.write(new_loc, "ubicacion", attempt)
    all_loc = locations.unionByName(
        spark.read.parquet(store.path("ubicacion", attempt)).select(*locations.columns))
    users_out = signups.conform_users(new_users, all_loc)
    store.write(users_out, "usuario", attempt)
    store.commit(attempt, as_of.date(), None, ["usuarios_rechazados", "ubicacion", "usuario"])
    written = spark.read.parquet(store.path("usuario", attempt))
    return (written.join(all_loc, "id_ubicacion")
            .select("id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia", "created_at",
                    "continente", "pais", "estado"))
