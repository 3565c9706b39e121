"""Ordered pages of a table, read by number and from the last key seen."""

import os

from cadenza.plans import star_queries
from cadenza.sources import pages
from cadenza.sources.tables import SourceTables


def test_pages_hold_every_row_once_in_order(spark, scratch):
    ids = [40, -7, 0, 12, 13, 100, 5]
    folder = os.path.join(scratch, "pages")
    rows = spark.createDataFrame([(i, None if i == 12 else f"row {i}") for i in ids], "id long, note string")
    pages.write_pages(rows.repartition(3), "id", 3, folder)
    found = {(r["page"], r["position"]): r["id"] for r in pages.read_pages(spark, folder).collect()}
    assert found == {(1, 1): -7, (1, 2): 0, (1, 3): 5, (2, 1): 12, (2, 2): 13, (2, 3): 40, (3, 1): 100}
    assert sorted(os.listdir(f"{folder}/pages"))[-3:] == ["page=1", "page=2", "page=3"]

    def after(key):
        return sorted(r["id"] for r in pages.page_after(spark, folder, "id", key).collect())
    assert (after(5), after(12), after(41), after(100)) == ([12, 13, 40], [13, 40], [100], [])


def test_all_events_come_in_pages(spark, small_dir):
    events = SourceTables(spark, small_dir).interacciones
    found = star_queries.event_pages(spark, small_dir, size=70)
    assert sorted(found.drop("pagina", "posicion").collect(), key=str) == sorted(events.collect(), key=str)
    places = [(r["pagina"] - 1) * 70 + r["posicion"] for r in found.orderBy("id_interaccion").collect()]
    assert places == list(range(1, len(places) + 1))


def test_no_rows_give_no_pages(spark, scratch):
    folder = os.path.join(scratch, "pages")
    pages.write_pages(spark.createDataFrame([], "id long, note string"), "id", 3, folder)
    assert pages.page_after(spark, folder, "id", 0).count() == 0
