"""Charts and unusual days, on rows worked out by hand and against plain counts."""

import datetime as dt
from collections import Counter
from statistics import mean, stdev

import pytest

from cadenza.operators import charts, star
from cadenza.plans import star_queries


def test_runs_end_with_a_month_off_the_chart(spark):
    months = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    rows = [("x", months[0], 1, 5), ("x", months[0], 2, 5), ("x", months[0], 3, 4),
            ("x", months[1], 1, 1), ("x", months[1], 2, 9), ("x", months[1], 3, 2),
            ("x", months[2], 2, 1), ("y", months[1], 1, 1)]
    plays = spark.createDataFrame(rows, "pais string, mes date, id_cancion long, reproducciones long")
    assert {tuple(r) for r in charts.monthly_charts(plays, top=2).collect()} == {
        ("x", months[0], 1, 1, 5, None, 1), ("x", months[0], 2, 2, 5, None, 1),
        ("x", months[1], 1, 2, 9, 2, 2), ("x", months[1], 2, 3, 2, None, 1),
        ("x", months[2], 1, 2, 1, None, 1), ("y", months[1], 1, 1, 1, None, 1)}


def test_days_without_events_count_as_zero(spark):
    first = dt.date(2024, 1, 1)
    counts = {("x", day): 3 + day % 2 for day in range(28)} | {
        ("x", 28): 9, ("x", 30): 4, ("y", 29): 2}
    rows = [(country, first + dt.timedelta(day), n) for (country, day), n in counts.items()]
    found = {(r["pais"], (r["fecha"] - first).days): r for r in charts.unusual_days(
        spark.createDataFrame(rows, "pais string, fecha date, eventos long")).collect()}
    assert set(found) == {(country, day) for country in "xy" for day in (28, 29, 30)}
    for (country, day), row in found.items():
        before = [counts.get((country, d), 0) for d in range(day - 28, day)]
        score = (counts.get((country, day), 0) - mean(before)) / (stdev(before) or 0.0001)
        assert (row["media"], row["desviacion"], row["Z_Score"]) == pytest.approx(
            (mean(before), stdev(before), score))
        assert row["anomalia"] == (abs(score) > 2)
    short = spark.createDataFrame(rows[:28], "pais string, fecha date, eventos long")
    assert charts.unusual_days(short).count() == charts.unusual_days(short.limit(0)).count() == 0


def test_charts_count_the_facts(spark, small_dir):
    facts = star_queries.interaction_facts(spark, small_dir).collect()
    months = Counter((r["pais"], r["fecha"].replace(day=1)) for r in facts)
    rows = star_queries.song_charts(spark, small_dir).collect()
    assert {(r["pais"], r["mes"]) for r in rows} == set(months)
    short = Counter((r["pais"], r["mes"]) for r in rows)
    played = Counter()
    for r in rows:
        played[r["pais"], r["mes"]] += r["reproducciones"]
    assert all(played[key] == months[key] for key, n in short.items() if n < 20)
    days = star_queries.consumption_anomalies(spark, small_dir).collect()
    last = {(r["pais"], r["fecha"]): r["eventos"] for r in days}
    counts = Counter((r["pais"], r["fecha"]) for r in facts)
    assert last and all(counts[key] == n for key, n in last.items())


def test_members_for_projections_are_there_once(spark, small_dir):
    rows = star_queries.sentinel_members(spark, small_dir).collect()
    assert sorted(r["dimension"] for r in rows) == ["dim_dispositivo", "dim_usuario"]
    stored = spark.createDataFrame([star.SENTINEL_DEVICE] * 2, star.DEVICE_KEY)
    assert star.device_members(stored).count() == 1
