"""Dimension keys over repeated loads from growing sources."""

import os

from pyspark.sql import functions as F

from cadenza.plans import star_queries
from cadenza.sources.tables import table_path


def test_keys_stay_when_members_are_added(spark, small_dir, scratch):
    root, grown = os.path.join(scratch, "warehouse"), os.path.join(scratch, "sources")
    before = star_queries.location_dimension(spark, small_dir, root=root).collect()
    places = spark.read.parquet(table_path(small_dir, "ubicacion"))
    # A made-up country that sorts before all others.
    added = places.limit(1).withColumn("pais", F.lit("AAA")).withColumn("continente", F.lit("AAA"))
    places.unionByName(added).write.parquet(table_path(grown, "ubicacion"))
    after = star_queries.location_dimension(spark, grown, root=root).collect()
    assert set(before) < set(after)
    assert len(after) == len(before) + 1 == len({r["id_ubicacion"] for r in after})


def test_a_repeated_load_adds_no_members(spark, small_dir, scratch):
    for dimension in (star_queries.calendar_dimension, star_queries.user_dimension,
                      star_queries.device_dimension, star_queries.song_dimension):
        first = dimension(spark, small_dir, root=scratch).collect()
        again = dimension(spark, small_dir, root=scratch).collect()
        assert first and sorted(first, key=str) == sorted(again, key=str)
        assert len(again) == dimension(spark, small_dir).count()
