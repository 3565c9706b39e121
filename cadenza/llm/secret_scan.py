"""Secrets in texts, told apart by how many owners share them.

Patterns find the candidates. The hash of each candidate's value is then counted over the whole
corpus: by how many owners and in how many repositories it occurs. A value that many owners have
is a copied example; one that stays with few owners looks like a live credential. Long opaque
strings without any keyword are too common to report by pattern alone, so they count as secrets
only when they are specific to an owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import written


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret value, and the least length of that value."""

    name: str
    pattern: str
    group: int
    least: int


ASSIGNED = Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                r"([A-Za-z0-9+/_.=-]+)", 2, 6)
ACCESS_KEY = Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX = Kind("hex", r"[0-9a-f]{24,}", 0, 24)
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])"
              r"(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{20,}", 0, 20)
PATTERN_KINDS = [ASSIGNED, ACCESS_KEY, HEX]
KINDS = [*PATTERN_KINDS, OPAQUE]

# A value that more owners share is a copied example.
OWNERS_OF_A_SECRET = 2

SPAN = "struct<start:int, kind:int, end:int, value:binary>"


def spans_of(text: Column, number: int, kind: Kind) -> Column:
    """Places of one kind, leftmost first and without overlaps, in characters.

    A match starts where the texts between the earlier matches and those matches end.
    """
    pattern, least = F.lit(kind.pattern), F.lit(kind.least)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
        F.slice(F.split(text, kind.pattern, -1), 1,
                F.size(F.regexp_extract_all(text, pattern, F.lit(0)))).alias("before"))

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        F.unhex(F.sha2(match["value"], 256)).alias("value"))
        spans = F.when(F.length(match["value"]) >= least,
                       F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda seen: seen["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """For every row of ``docs`` its ``secrets``: an array of (start, kind, end, owners,
    repositories, copied), in order; ``kind`` is a position in ``KINDS``.

    Pattern matches are always listed, opaque strings only if few owners have them and no
    pattern match overlaps them. A null or empty text has no secrets; rows without an owner
    count as one owner. Rows that repeat an id are scanned row by row. Columns other than those
    named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = written(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.concat(*[spans_of(text, i, kind) for i, kind in enumerate(KINDS)]).alias("spans")),
        "secret-candidates")
    candidates = scanned.select("row", "owner", "repository", F.inline("spans"))
    usage = (candidates.select("value", "owner", "repository").distinct()
             .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("value").agg(F.count("*").alias("owners"),
                                   F.sum("repositories").alias("repositories")))
    judged = candidates.select("row", "start", "kind", "end", "value").join(usage, "value").select(
        "row", F.struct("start", "kind", "end", "owners", "repositories",
                        (F.col("owners") > OWNERS_OF_A_SECRET).alias("copied")).alias("secret"))
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    opaque = KINDS.index(OPAQUE)
    patterned = F.filter("secrets", lambda s: s["kind"] != opaque)
    owned = F.filter("secrets", lambda s: (s["kind"] == opaque) & ~s["copied"] & ~F.exists(
        patterned, lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])))
    secrets = listed.select("row", F.array_sort(F.concat(patterned, owned)).alias("secrets"))
    return scanned.select("id", "row").join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", F.array().cast(
            secrets.schema["secrets"].dataType)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")
