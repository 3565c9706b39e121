"""Data-quality checks: column rules, key uniqueness and orphan references.

Parquet enforces no constraints, so the source schema's rules are queries that
return violations. Each table's column rules are counted in one scan; references
are checked after aggregating the child keys (partial aggregation absorbs hot keys),
so the anti join only sees distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column rules of the source schema: table -> [(column, rule)], where a rule is
# 'no_nulo' (not null) or 'max_<n>' (at most n characters; null passes).
COLUMN_RULES = {
    "interacciones": [("id_usuario", "no_nulo"), ("id_cancion", "no_nulo"),
                      ("tipo_evento", "no_nulo"), ("id_usuario", "max_255"),
                      ("id_cancion", "max_255"), ("tipo_evento", "max_50")],
    "usuario": [("id_usuario", "max_100"), ("nombre", "max_150"), ("rango_edad", "max_30"),
                ("tipo_membresia", "max_50")],
    "cancion": [("idioma", "max_10"), ("tema", "max_100"), ("genero", "max_100"),
                ("id_autor", "max_255")],
    "dispositivo": [("tipo_dispositivo", "max_100"), ("sistema_operativo", "max_100"),
                    ("idioma_dispositivo", "max_50"), ("tipo_conexion", "max_50")],
    "ubicacion": [("continente", "max_50"), ("pais", "max_100"), ("estado", "max_100")],
}

# Primary and natural keys: (table, key columns).
KEYS = [
    ("interacciones", ["id_interaccion"]),
    ("fecha", ["id_fecha"]),
    ("dispositivo", ["id_dispositivo"]),
    ("usuario", ["id_usuario"]),
    ("cancion", ["id_cancion"]),
    ("ubicacion", ["id_ubicacion"]),
    ("ubicacion", ["continente", "pais", "estado"]),
]

# References: (child table, child column, parent table, parent column, parent as text).
REFERENCES = [
    ("interacciones", "id_fecha", "fecha", "id_fecha", False),
    ("interacciones", "id_dispositivo", "dispositivo", "id_dispositivo", False),
    ("interacciones", "id_usuario", "usuario", "id_usuario", False),
    ("interacciones", "id_cancion", "cancion", "id_cancion", True),
    ("cancion", "id_autor", "usuario", "id_usuario", False),
    ("usuario", "id_ubicacion", "ubicacion", "id_ubicacion", False),
]


def _violation(column: str, rule: str) -> F.Column:
    c = F.col(column)
    if rule == "no_nulo":
        return c.isNull()
    limit = int(rule.split("_", 1)[1])
    return F.coalesce(F.length(c) > limit, F.lit(False))


def column_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count; one aggregation per table."""
    parts = []
    for table, rules in COLUMN_RULES.items():
        counts = tables[table].agg(*[F.count_if(_violation(c, r)).alias(f"v{i}")
                                     for i, (c, r) in enumerate(rules)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("tabla"), F.lit(c).alias("columna"),
                     F.lit(r).alias("regla"), F.col(f"v{i}").alias("violaciones"))
            for i, (c, r) in enumerate(rules)])).alias("x")).select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_uniqueness_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row (null key values are not reported)."""
    parts = []
    for table, cols in KEYS:
        df = tables[table]
        not_null = None
        for c in cols:
            cond = F.col(c).isNotNull()
            not_null = cond if not_null is None else not_null & cond
        dupes = (df.where(not_null).groupBy(*cols).count().where(F.col("count") > 1))
        parts.append(dupes.select(
            F.lit(table).alias("tabla"), F.lit(",".join(cols)).alias("clave"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("valor"),
            F.col("count").alias("filas")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows whose non-null value has no parent, and distinct
    orphan values."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for child, ccol, parent, pcol, as_text in REFERENCES:
        values = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("n")))
        pkey = F.col(pcol).cast("string") if as_text else F.col(pcol)
        parents = tables[parent].select(pkey.alias("v")).where(F.col("v").isNotNull()).distinct()
        orphans = values.join(parents, "v", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("huerfanos"),
            F.count(F.lit(1)).cast("long").alias("valores"))
            .select(F.lit(f"{child}.{ccol}").alias("relacion"), "huerfanos", "valores"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "relacion string, huerfanos bigint, "
                                                       "valores bigint")
