"""Column helpers and small operators on rows built here, including odd ones."""

import datetime as dt
import unicodedata

from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.functions.bands import age_band, marketing_action
from cadenza.functions.dates import age_years
from cadenza.functions.text import display_title, fold_accents, format_duration, strip_ws
from cadenza.operators import friction, geography, lyrics, star


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_age_bands(spark):
    got = [one(spark, age_band(F.col("v")), a, "v int") for a in [0, 12, 13, 64, 65, 121, None]]
    assert got == ["Niño", "Niño", "Adolescente", "Adulto Mayor", "Tercera Edad",
                   "Desconocido", "Desconocido"]


def test_leap_day_age(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2023, 3, 1))], "b date, a date")
    assert [r[0] for r in df.select(age_years("b", "a")).collect()] == [22, 23]


def test_fold_and_strip(spark):
    assert one(spark, fold_accents(F.col("v")), " São Paulo ") == "sao paulo"
    assert one(spark, fold_accents(F.col("v")), "Mork Øst") == "mork øst"


def test_folding_equals_decomposition_without_marks(spark):
    for text in ["ガギぐ", "Ṩ ǭ ΐ й", "한국어 각 가", "Å \u212b", "بِسْ", "日本"]:
        decomposed = unicodedata.normalize("NFD", text.lower())
        expected = "".join(c for c in decomposed if not unicodedata.combining(c))
        assert one(spark, fold_accents(F.col("v")), text) == expected
    assert one(spark, strip_ws(F.col("v")), "\t  x y \n") == "x y"


def test_display_title(spark):
    title = display_title(F.col("v"))
    assert one(spark, title, "outputs/temp_123e4567-e89b-12d3-a456-426614174000_mi-tema.mp3") \
        == "Temp Mi Tema"
    assert one(spark, title, "outputs/.mp3") == "Canción"
    assert one(spark, title, "outputs/it's-mp3song.wav") == "It'S Mp3Song"


def test_duration_labels(spark):
    got = [one(spark, format_duration(F.col("v")), ms, "v bigint")
           for ms in [0, 61999, -5, 3600000]]
    assert got == ["0:00", "1:01", "0:00", "60:00"]


def test_marketing_action_bounds(spark):
    got = [one(spark, marketing_action(F.col("v")), s, "v double") for s in [0.3, 0.7, 0.1, 0.9]]
    assert got[:2] == ["Monitorear / Neutro"] * 2
    assert got[2].startswith("SUSPENDER") and got[3].startswith("INVERTIR")


def test_lexicon_sentiment(spark):
    df = spark.createDataFrame([("a", "amor"), ("b", "amor,"), ("c", "feliz"),
                                ("d", "triste dolor")], "ruta string, texto string")
    got = {r["ruta"]: r["genero"] for r in lyrics.lyric_sentiment(df).collect()}
    assert got == {"a": lyrics.POSITIVE, "b": lyrics.NEUTRAL, "c": lyrics.NEUTRAL,
                   "d": lyrics.NEGATIVE}


def test_skip_flag_is_exact(spark):
    rows = [(1, "t", "g", 100, 29, 0), (2, "t", "g", 100, 30, 0), (3, "t", "g", 100, 90, 1)]
    df = spark.createDataFrame(rows, "id_interaccion bigint, tema string, genero string, "
                                     "duracion int, tiempo_reproduccion int, dio_dislike int")
    got = {r["id_interaccion"]: r["skip"] for r in friction.skip_flags(df).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 1.0}


def test_single_segment_zscore_is_zero(spark):
    rates = spark.createDataFrame([("t", "g", 0.4, 3)], "tema string, genero string, "
                                                          "skip_rate double, total_reproducciones bigint")
    row = friction.segment_zscores(rates).first()
    assert row["Z_Score"] == 0.0 and row["Estatus"] == "Normal"


def test_projection_is_exact_decimal(spark):
    base = spark.createDataFrame([("c", "p", "e", 1, 10.0, 10)],
                                 "continente string, pais string, estado string, meses int, "
                                 "kpi_base double, total_eventos bigint")
    rows = star.scenario_projection(base, dt.date(2024, 1, 15), months=2).collect()
    got = {(r["nombre_escenario"], r["fecha"]): r["kpi_proyectado_valor"] for r in rows}
    assert got[("Optimista", dt.date(2024, 3, 1))] == Decimal("13.23")
    assert got[("Pesimista", dt.date(2024, 2, 1))] == Decimal("9.00")


def test_country_misspellings_resolve(spark):
    # A made-up catalog and sign-up values for the test.
    catalog = spark.createDataFrame(
        [(1, "MX", "Mexico", "Mexico", "América del Norte", None),
         (2, "ES", "España", "España", "Europa", None)],
        "ordinal int, alpha_2 string, spelling string, pais string, continente string, "
        "estado string")
    raw = spark.createDataFrame([("Mejico",), ("mexica",), ("zzzz",), ("  ESPAÑA ",)],
                                "country string")
    got = {r["country"]: (r["pais"], r["encontrado"])
           for r in geography.match_countries(raw, catalog).collect()}
    assert got["Mejico"] == ("Mexico", True)
    assert got["mexica"] == ("Mexico", True)
    assert got["zzzz"] == ("zzzz", False)
    assert got["  ESPAÑA "] == ("España", True)
