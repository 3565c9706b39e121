"""Cohort rows worked out by hand."""

import datetime as dt

from cadenza.operators import retention
from cadenza.plans import retention_queries, star_queries


def test_months_without_activity_are_rows(spark):
    day = dt.date
    users = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 31)), ("b", dt.datetime(2024, 1, 1)), ("c", dt.datetime(2022, 5, 5)),
         ("d", dt.datetime(2024, 5, 1)), ("e", None)], "id_usuario string, created_at timestamp_ntz")
    facts = spark.createDataFrame(
        [("a", day(2024, 1, 2)), ("a", day(2024, 3, 1)), ("a", day(2024, 3, 9)), ("b", day(2024, 3, 3)),
         ("c", day(2023, 12, 31)), ("e", day(2024, 1, 1))], "id_usuario string, fecha date")
    found = {tuple(r) for r in retention.cohorts(users, facts).collect()}
    january, may = day(2024, 1, 1), day(2022, 5, 1)
    assert found == {
        (january, 0, 2, 1, 0.5), (january, 1, 2, 0, 0.0), (january, 2, 2, 2, 1.0),
        (may, 19, 1, 1, 1.0), (may, 20, 1, 0, 0.0), (may, 21, 1, 0, 0.0), (may, 22, 1, 0, 0.0)}
    assert retention.cohorts(users, facts.limit(0)).count() == 0


def test_every_active_month_is_counted(spark, small_dir):
    facts = star_queries.interaction_facts(spark, small_dir).collect()
    users = {r["id_usuario"]: r["created_at"].date().replace(day=1)
             for r in spark.read.parquet(f"{small_dir}/usuario.parquet").collect()}
    months = {(r["id_usuario"], r["fecha"].replace(day=1)) for r in facts}
    expected = sum(month >= users[user] for user, month in months)
    rows = retention_queries.cohort_retention(spark, small_dir).collect()
    assert sum(r["activos"] for r in rows) == expected > 0
