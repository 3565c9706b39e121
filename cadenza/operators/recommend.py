"""Song recommendations from shared likes.

The score of a song for a user adds up, over the songs that the user likes, how many users like
both. That is a product of two sparse matrices: user by liked song, and song by song. Songs that
a large share of all users likes would fill it with nearly every pair of user and song, all ranked
by the same few numbers. Users who like the same of these hits therefore share one ranked list, and
each reads only as far down as its own best songs can stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hits: at most this many songs, each liked by this share of the users. Others are multiplied out.
MAX_HITS = 8
HIT_SHARE = 0.01


def hit_songs(likes: DataFrame, n_users: int) -> list:
    """The songs with the most likes, if a good share of all users likes them."""
    counted = likes.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
    top = counted.where(F.col("n") >= max(2, HIT_SHARE * n_users)).orderBy(
        F.desc("n"), "song").limit(MAX_HITS)
    return sorted(row["song"] for row in top.collect())


def shared_likes(likes: DataFrame) -> DataFrame:
    """How many users like both ``liked`` and ``song``, for every ordered pair that any user likes."""
    other = likes.select("user", F.col("song").alias("liked"))
    return likes.join(other, "user").where(F.col("song") != F.col("liked")).groupBy(
        "liked", "song").agg(F.count(F.lit(1)).alias("n"))


def hit_lists(users: DataFrame, pairs: DataFrame, hits: list) -> DataFrame:
    """For each set of hits that some user likes, all songs ranked by their score from these."""
    by_bit = F.array(*[F.struct(F.lit(1 << i).alias("bit"), F.lit(song).alias("liked"))
                       for i, song in enumerate(hits)])
    sets = users.select("hits").where("hits > 0").distinct().select(
        "hits", F.explode(by_bit).alias("hit")).where(
        F.col("hits").bitwiseAND(F.col("hit.bit")) > 0).select("hits", "hit.liked")
    scored = pairs.where(F.col("liked").isin(hits)).join(F.broadcast(sets), "liked").groupBy(
        "hits", "song").agg(F.sum("n").alias("score"))
    by_score = Window.partitionBy("hits").orderBy(F.desc("score"), "song")
    return scored.withColumn("place", F.row_number().over(by_score))


def recommend(taste: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best songs that each user has not heard, with ``place`` (from 1) and ``score``.

    ``taste`` has one row for each ``user`` and ``song`` that the user has heard, and whether it is
    ``liked``. The score counts the pairs of another user and a song that both like, where the
    other user also likes the recommended song. Equal scores go to the smaller song. Users whose
    likes nobody shares get no row.
    """
    likes = taste.where("liked").select("user", "song")
    hits = hit_songs(likes, taste.select("user").distinct().count())
    pairs = shared_likes(likes).checkpoint()

    def bit(song: Column) -> Column:
        value = F.lit(0)
        for i, hit in enumerate(hits):
            value = F.when(song == F.lit(hit), 1 << i).otherwise(value)
        return value

    users = taste.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_heard"),
        F.sum(F.when(F.col("liked"), bit(F.col("song"))).otherwise(0)).cast("int").alias("hits"))
    lists = hit_lists(users, pairs, hits).checkpoint() if hits else None

    scores = likes.where(~F.col("song").isin(hits)).withColumnRenamed("song", "liked").join(
        pairs, "liked").groupBy("user", "song").agg(F.sum("n").alias("score"))
    if lists is not None:
        scores = scores.checkpoint()
        # A user's best songs that only hits speak for stand in the list above this place, since
        # no more songs than these can be heard already or have a score of their own.
        own = scores.groupBy("user").agg(F.count(F.lit(1)).alias("n_own"))
        length = F.broadcast(lists.groupBy("hits").agg(F.max("place").alias("length")))
        reach = users.join(own, "user", "left").join(length, "hits").select(
            "user", "hits", F.explode(F.sequence(F.lit(1), F.least(
                F.col("length"), (F.col("n_heard") + F.coalesce("n_own", F.lit(0)) + top).cast("int")
            ))).alias("place"))
        from_hits = reach.join(lists, ["hits", "place"]).select("user", "song", "score")
        both = scores.join(users.select("user", "hits"), "user").join(
            lists.select("hits", "song", F.col("score").alias("more")), ["hits", "song"], "left")
        scores = both.select("user", "song", (
            F.col("score") + F.coalesce("more", F.lit(0))).alias("score")).unionByName(
            from_hits).groupBy("user", "song").agg(F.max("score").alias("score"))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "song")
    return scores.join(taste.select("user", "song"), ["user", "song"], "left_anti").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= top)
