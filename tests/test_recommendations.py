"""Recommendations against a plain count of shared likes."""

import random
from collections import Counter, defaultdict

import pytest

from cadenza.operators import recommend, star
from cadenza.plans import graph_queries
from cadenza.sources.tables import SourceTables


def expected(taste, top=10):
    heard, likes = defaultdict(set), defaultdict(set)
    for user, song, liked in taste:
        heard[user].add(song)
        if liked:
            likes[user].add(song)
    rows = set()
    for user in heard:
        scores = Counter()
        for other in list(likes):
            shared = len(likes[user] & likes[other])
            scores.update({song: shared for song in likes[other] - heard[user] if shared})
        best = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:top]
        rows |= {(user, place, song, score) for place, (song, score) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("max_hits, share", [(8, 0.01), (2, 0.3), (8, 1.1)])
def test_best_songs_equal_a_plain_count(spark, monkeypatch, max_hits, share):
    monkeypatch.setattr(recommend, "MAX_HITS", max_hits)
    monkeypatch.setattr(recommend, "HIT_SHARE", share)
    draw = random.Random(max_hits)
    taste = {(f"u{u}", draw.randint(2, 40)): draw.random() < 0.6 for u in range(40) for _ in range(u % 9)}
    taste |= {(f"u{u}", 1): True for u in range(0, 60, 2)}  # a song that everybody likes
    rows = [(user, song, liked) for (user, song), liked in taste.items()]
    found = recommend.recommend(spark.createDataFrame(rows, "user string, song long, liked boolean"), 5)
    assert {(r["user"], r["place"], r["song"], r["score"]) for r in found.collect()} == expected(rows, 5)


def test_query_treats_identical_songs_as_one(spark, small_dir):
    src = SourceTables(spark, small_dir)
    first = {}
    known = {r["id_usuario"] for r in src.usuario.collect()}
    songs = {}
    for row in sorted(src.cancion.collect(), key=lambda r: r["id_cancion"]):
        if row["id_autor"] in known:
            songs[row["id_cancion"]] = first.setdefault(tuple(row[c] for c in star.SONG_KEY),
                                                        row["id_cancion"])
    taste = {}
    for fact in star.interaction_facts(src).collect():
        key = fact["id_usuario"], songs[fact["id_cancion_origen"]]
        taste[key] = taste.get(key, False) or fact["dio_like"] == 1
    found = graph_queries.song_recommendations(spark, small_dir).collect()
    assert set(map(tuple, found)) == expected([(*key, liked) for key, liked in taste.items()])
    assert len(found) > 0
