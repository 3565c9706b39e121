"""Fuzzy correction of sign-up geography against a catalog of accepted spellings.

Scores are computed once per distinct input value, never per sign-up row. The score
of two folded strings a and b is the greatest of

* 100 x (1 - edit distance / longer length),
* 0.95 x the same on the words of each, sorted and joined by one space,
* 90 when every word of one is a word of the other,

and 0 when the input is empty. Candidates are grouped into arrays per block (all
countries, or the states of one country) and per bucket of at most ``BUCKET`` entries;
each input row is joined to the buckets of its block and scored with array functions
on the JVM. The candidate arrays come from the geography catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import WS_CLASS, clean_lower, fold_accents, is_blank

BUCKET = 256
UNKNOWN = "Desconocido"
COUNTRY_MIN_SCORE = 80.0
STATE_MIN_SCORE = 10.0


def _ratio(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        100.0 * (1.0 - F.levenshtein(a, b) / longest))


def _words(s: Column) -> Column:
    return F.split(s, f"{WS_CLASS}+")


def fuzzy_score(a: Column, b: Column) -> Column:
    """Similarity of two folded strings on a 0-100 scale (see module doc)."""
    wa, wb = _words(a), _words(b)
    sorted_a = F.array_join(F.array_sort(wa), " ")
    sorted_b = F.array_join(F.array_sort(wb), " ")
    subset = (F.size(F.array_except(wa, wb)) == 0) | (F.size(F.array_except(wb, wa)) == 0)
    best = F.greatest(_ratio(a, b), 0.95 * _ratio(sorted_a, sorted_b),
                      F.when(subset, F.lit(90.0)).otherwise(F.lit(0.0)))
    return F.when(F.length(a) == 0, F.lit(0.0)).otherwise(best)


def _candidate_groups(candidates: DataFrame, block: Column, payload: list[str]) -> DataFrame:
    """(block, bucket, array of candidates) rows of a candidate table."""
    ranked = candidates.withColumn("_blk", block).withColumn(
        "_bucket", F.floor((F.row_number().over(
            Window.partitionBy("_blk").orderBy("ordinal")) - 1) / BUCKET))
    entry = F.struct(F.col("ordinal"), fold_accents("spelling").alias("texto"),
                     *[F.col(c) for c in payload])
    return ranked.groupBy("_blk", "_bucket").agg(F.collect_list(entry).alias("_cands"))


def best_candidates(inputs: DataFrame, key_cols: list[str], text: Column, block: Column,
                    groups: DataFrame) -> DataFrame:
    """Best candidate per input row (by score, then lowest ordinal); ``_best`` is null
    when the block has no candidates. ``key_cols`` identify the input rows."""
    probe = inputs.select(*key_cols, text.alias("_texto"), block.alias("_blk"))
    joined = probe.join(groups, "_blk", "left")
    scored = F.array_max(F.transform(F.col("_cands"), lambda c: F.struct(
        fuzzy_score(F.col("_texto"), c["texto"]).alias("puntaje"),
        (-c["ordinal"]).alias("orden_neg"), c.alias("cand"))))
    per_bucket = joined.select(*key_cols, scored.alias("_best"))
    return per_bucket.groupBy(*key_cols).agg(F.max("_best").alias("_best"))


def match_countries(values: DataFrame, catalog: DataFrame, min_score: float = COUNTRY_MIN_SCORE
                    ) -> DataFrame:
    """Distinct ``country`` values -> (country, entrada, pais, puntaje, encontrado)."""
    countries = catalog.where(F.col("estado").isNull())
    groups = _candidate_groups(countries, F.lit(0), ["pais"])
    distinct = values.select("country").where(F.col("country").isNotNull()).distinct()
    best = best_candidates(distinct, ["country"], fold_accents("country"), F.lit(0), groups)
    entrada = clean_lower("country")
    score = F.col("_best.puntaje")
    found = F.coalesce(score >= min_score, F.lit(False)) & (F.length(entrada) > 0)
    return best.select(
        "country", entrada.alias("entrada"),
        F.when(found, F.col("_best.cand.pais")).otherwise(entrada).alias("pais"),
        F.when(F.length(entrada) == 0, F.lit(0.0)).otherwise(
            F.coalesce(score, F.lit(0.0))).alias("puntaje"),
        found.alias("encontrado"))


def match_states(pairs: DataFrame, countries: DataFrame, catalog: DataFrame,
                 min_score: float = STATE_MIN_SCORE) -> DataFrame:
    """Distinct (country, state) pairs with non-null state, matched within the country
    resolved by ``match_countries`` -> (country, state, pais, estado, puntaje)."""
    states = catalog.where(F.col("estado").isNotNull())
    groups = _candidate_groups(states, F.col("pais"), ["estado"])
    distinct = (pairs.select("country", "state").where(F.col("state").isNotNull()).distinct()
                .join(countries.select("country", "pais", "encontrado"), "country", "left"))
    matched = F.coalesce(F.col("encontrado"), F.lit(False))
    block = F.when(matched, F.col("pais"))
    keys = ["country", "state", "pais", "encontrado"]
    best = best_candidates(distinct, keys, fold_accents("state"), block, groups)
    entrada = clean_lower("state")
    score = F.col("_best.puntaje")
    use = F.coalesce(F.col("encontrado"), F.lit(False)) & F.coalesce(score >= min_score,
                                                                     F.lit(False))
    return best.select(
        "country", "state", "pais",
        F.when(use, F.col("_best.cand.estado")).otherwise(entrada).alias("estado"),
        F.when(F.coalesce(F.col("encontrado"), F.lit(False)), score).alias("puntaje"))


def continent_of(countries: DataFrame, catalog: DataFrame) -> DataFrame:
    """(country, pais, continente) for every distinct country value, null included."""
    continents = (catalog.groupBy("pais")
                  .agg(F.min_by("alpha_2", "ordinal").alias("alpha_2")))
    by_code = catalog.groupBy("alpha_2").agg(F.min_by("continente", "ordinal").alias("continente"))
    lookup = continents.join(by_code, "alpha_2").select(
        F.col("pais").alias("_pais_m"), "continente")
    joined = countries.join(lookup, (F.col("encontrado"))
                            & (F.col("pais") == F.col("_pais_m")), "left")
    return joined.select("country", "pais",
                         F.coalesce(F.col("continente"), F.lit(UNKNOWN)).alias("continente"))


def resolve_geography(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct (country, state): resolved pais, estado and continente, with
    'Desconocido' for null or blank values."""
    countries = match_countries(raw, catalog)
    states = match_states(raw, countries, catalog)
    cont = continent_of(countries, catalog)
    pairs = raw.select("country", "state").dropDuplicates()
    found = states.select(F.col("country").alias("_country"), F.col("state").alias("_state"),
                          F.col("estado").alias("_estado"))
    out = (pairs.join(countries.select("country", "pais", "encontrado"), "country", "left")
           .join(found, F.col("country").eqNullSafe(F.col("_country"))
                 & F.col("state").eqNullSafe(F.col("_state")), "left")
           .join(cont.select("country", F.col("continente")), "country", "left"))
    return out.select(
        "country", "state",
        F.when(is_blank("country"), F.lit(UNKNOWN)).otherwise(F.col("pais")).alias("pais"),
        F.when(is_blank("state"), F.lit(UNKNOWN)).otherwise(F.col("_estado")).alias("estado"),
        F.coalesce(F.col("continente"), F.lit(UNKNOWN)).alias("continente"))


def continent_lookup(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    countries = match_countries(raw, catalog)
    everything = raw.select("country").distinct()
    cont = continent_of(countries, catalog)
    out = everything.join(cont, everything["country"].eqNullSafe(cont["country"]), "left")
    return out.select(everything["country"], cont["pais"],
                      F.coalesce(cont["continente"], F.lit(UNKNOWN)).alias("continente"))


# The six-entry marketing region map: lower-cased country -> region.
MARKET_REGIONS = [
    ("méxico", "LATAM"),
    ("panamá", "LATAM"),
    ("españa", "Europa"),
    ("colombia", "LATAM"),
    ("ee.uu.", "Norteamérica"),
    ("united states", "Norteamérica"),
]


def market_regions(raw: DataFrame) -> DataFrame:
    """Region by exact lookup of the lower-cased, stripped country; accents matter."""
    mapping = F.create_map(*[F.lit(x) for pair in MARKET_REGIONS for x in pair])
    key = clean_lower("country")
    region = (F.when(is_blank("country"), F.lit(UNKNOWN))
              .otherwise(F.coalesce(F.try_element_at(mapping, key), F.lit("Otros"))))
    return raw.select("country", "state").dropDuplicates().select(
        "country", "state", region.alias("region"),
        F.when(is_blank("country"), F.lit(UNKNOWN)).otherwise(key).alias("pais_limpio"),
        F.when(is_blank("state"), F.lit(UNKNOWN)).otherwise(clean_lower("state")).alias(
            "estado_limpio"))
