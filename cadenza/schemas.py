"""Explicit schemas of the source tables and the warehouse tables.

Column names and label values stay in Spanish, as the source systems use them.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "smallint": T.ShortType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "binary": T.BinaryType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Flat 'name type, name type' column list -> StructType (no session needed)."""
    fields = []
    for part in spec.split(", "):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(typ.strip()), True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "usuarios": _schema(
        "cognito_id string, email string, username string, birthdate string, "
        "country string, state string, created_at string"),
    "catalogo_geo": _schema(
        "ordinal int, alpha_2 string, spelling string, pais string, continente string, "
        "estado string"),
    "ubicacion": _schema("id_ubicacion bigint, continente string, pais string, estado string"),
    "usuario": _schema(
        "id_usuario string, nombre string, edad int, rango_edad string, "
        "tipo_membresia string, created_at timestamp_ntz, id_ubicacion bigint"),
    "cancion": _schema(
        "id_cancion bigint, duracion int, idioma string, tema string, genero string, "
        "id_autor string"),
    "fecha": _schema(
        "id_fecha bigint, fecha date, hora string, dia int, mes int, anio int"),
    "dispositivo": _schema(
        "id_dispositivo bigint, tipo_dispositivo string, sistema_operativo string, "
        "idioma_dispositivo string, tipo_conexion string"),
    "interacciones": _schema(
        "id_interaccion bigint, id_fecha bigint, id_dispositivo bigint, id_usuario string, "
        "id_cancion string, tipo_evento string, tiempo_reproduccion int, dio_like boolean, "
        "descargada boolean, dio_dislike boolean"),
    "telemetria": _schema("recibido_en timestamp_ntz, cuerpo string"),
    "eventos_reproductor": _schema(
        "session_id string, seq bigint, ts timestamp_ntz, id_usuario string, "
        "id_cancion string, action string, position_ms bigint"),
    "manifiesto": _schema(
        "fila bigint, ruta_s3 string, ruta_letra string, cognito_id string"),
    "letras": _schema(
        "ruta string, contenido binary, genero_etiqueta string, tema_etiqueta string, "
        "idioma_etiqueta string"),
}

# The interaction event columns in DDL order.
EVENT_COLUMNS = [f.name for f in SOURCE_SCHEMAS["interacciones"].fields]

# Telemetry payload as the client sends it.
TELEMETRY_CONTEXT = _schema(
    "dispositivo string, sistema_operativo string, idioma string, tipo_conexion string")
TELEMETRY_PAYLOAD = T.StructType(
    _schema("id_usuario string, id_cancion string, tipo_evento string").fields
    + [T.StructField("contexto_dispositivo", TELEMETRY_CONTEXT, True),
       T.StructField("segundos_escuchados", T.DoubleType(), True)])

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_ubicacion": _schema("id_ubicacion bigint, continente string, pais string, estado string"),
    "dim_fecha_hora": _schema(
        "id_fecha_hora bigint, fecha date, dia int, mes int, trimestre int, anio int, "
        "dia_semana string"),
    "dim_usuario": _schema(
        "id_usuario string, nombre string, edad int, rango_edad string, tipo_membresia string"),
    "dim_dispositivo": _schema(
        "id_dispositivo bigint, tipo_dispositivo string, sistema_operativo string, "
        "idioma_dispositivo string"),
    "dim_cancion": _schema(
        "id_cancion bigint, id_autor string, duracion int, idioma string, genero string, "
        "tema string"),
    "dim_escenario": _schema(
        "id_escenario bigint, nombre_escenario string, descripcion string, "
        "fecha_creacion timestamp_ntz"),
    "hechos_interacciones": _schema(
        "id_interaccion bigint, id_fecha_hora bigint, id_usuario string, id_cancion bigint, "
        "id_cancion_origen bigint, id_ubicacion bigint, id_dispositivo bigint, tiempo_reproduccion int, "
        "dio_like smallint, dio_dislike smallint, descargada smallint, mes_particion int"),
    "hechos_adquisicion": _schema(
        "id_adquisicion bigint, id_fecha_hora bigint, id_usuario string, id_ubicacion bigint, "
        "id_dispositivo bigint, usuario_registrado int, fecha_sustituta boolean"),
    "hechos_simulaciones": _schema(
        "id_simulacion bigint, id_escenario bigint, id_ubicacion bigint, id_fecha_hora bigint, "
        "id_usuario string, id_dispositivo bigint, kpi_proyectado_valor decimal(15,2), "
        "metodo_proyeccion string"),
    "hechos_data_quality": _schema(
        "id_log bigint, id_fecha_hora bigint, entidad_afectada string, tipo_error string, "
        "detalle_error string, severidad int, id_interaccion bigint"),
}

# Columns that the jobs keep beside those of the warehouse's data model.
STORAGE_COLUMNS = {
    "hechos_interacciones": ["id_cancion_origen", "mes_particion"],
    "hechos_adquisicion": ["fecha_sustituta"],
    "hechos_data_quality": ["id_interaccion"],
}
