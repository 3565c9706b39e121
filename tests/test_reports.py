"""The CSV files that the report jobs write."""

from cadenza.plans import retention_queries, star_queries
from cadenza.sources.files import read_report_csv


def test_friction_report_writes_all_segments_and_the_worst(spark, small_dir, scratch):
    report = star_queries.friction_report(spark, small_dir, out_dir=f"{scratch}/friction")
    rows = report.collect()
    written = read_report_csv(spark, f"{scratch}/friction/reporte", report.schema).collect()
    assert rows and sorted(written, key=str) == sorted(rows, key=str)
    worst = spark.read.option("header", True).csv(f"{scratch}/friction/puntos_friccion")
    assert worst.count() == sum(r["Z_Score"] > 2 for r in rows)


def test_retention_report_writes_coefficients_and_actions(spark, small_dir, scratch):
    users = retention_queries.retention_report(spark, small_dir, out_dir=f"{scratch}/retention")

    def column(name, field):
        table = spark.read.option("header", True).csv(f"{scratch}/retention/{name}")
        return [float(r[field]) for r in sorted(table.collect(), key=lambda r: int(r["orden"]))]

    coefficients = column("coeficientes", "coeficiente")
    assert coefficients and coefficients == sorted(coefficients, reverse=True)
    assert sum(column("acciones", "usuarios")) == users.count()
