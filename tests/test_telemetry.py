"""Telemetry bodies made up for the test."""

import datetime as dt
import json
from cadenza.operators.signups import upsert_users


def body(seconds):
    return json.dumps({"id_usuario": "u", "id_cancion": "1", "tipo_evento": "like",
                       "segundos_escuchados": seconds, "contexto_dispositivo": {
                           "dispositivo": "a", "sistema_operativo": "b", "idioma": "c",
                           "tipo_conexion": "d"}})


def test_ages_of_upserted_users_follow_the_birthdate(spark):
    known = spark.createDataFrame([("a", "old", 3, "x", "premium"), ("b", "kept", 4, "y", "normal")],
                                  "id_usuario string, nombre string, edad int, rango_edad string, "
                                  "tipo_membresia string")
    raw = spark.createDataFrame(
        [(" A ", None, "1850-01-02"), ("c", "Cy", "2030-01-01"), ("d", "Di", "soon")],
        "cognito_id string, username string, birthdate string")
    found = {tuple(r) for r in upsert_users(known, raw, dt.date(2025, 1, 1)).collect()}
    assert found == {("a", None, 174, "35+", "premium"), ("b", "kept", 4, "y", "normal"),
                     ("c", "cy", -5, "Menor de edad", "Gratuito"), ("d", "di", 0, "Desconocido", "Gratuito")}
