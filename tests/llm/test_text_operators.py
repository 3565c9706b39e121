"""Text operators on small made-up rows, odd ones included."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import (decontamination, exact_dedup, fixity, jaccard_join, language_id,
                         licence_scan, packing, quality, secret_scan, token_counts)

SCHEMA = "doc_id long, text string, source string, lang string, row long, id string, n int"
SENTENCE = " ".join(f"word{i}" for i in range(60))


def table(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame(
        [(i, t, None if i % 5 == 0 else "a", lang, 7, "x", 1)
         for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = [None, "", "  \t", "one", "one", SENTENCE, SENTENCE, "naïve Ünï \U0001f600 x" * 3, "a" * 5000]


def test_token_counts_equal_the_library(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = [*ODD, "end<|endoftext|> of", "it's  12  o'clock\n\n!"]
    rows = token_counts.count_tokens(table(spark, texts), path, limit=10).collect()
    library = Tokenizer.from_file(path)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())
    assert token_counts.count_tokens(table(spark, []), path).count() == 0


def test_languages_of_known_and_unseen_words(spark):
    texts = ["the cat and the dog", "le chat et le chien"] * 4 + [None, "123", "the thecat"]
    docs = table(spark, texts, ["en", "fr"] * 4 + [None, "en", None])
    model = language_id.train_language_model(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(docs, model).collect()}
    assert [found[i] for i in (0, 1, 8, 9, 10)] == ["en", "fr", "und", "und", "en"]
    assert language_id.drop_unidentified(docs, model).count() == 9
    untaught = language_id.train_language_model(table(spark, []))
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, untaught).collect()} == {"und"}


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    docs = table(spark, ["a b", "ab", "a  b", None, " ", "c"])
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
             for r in exact_dedup.find_copies(docs).collect()}
    assert found == {0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True),
                     3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    repeated = docs.union(docs)
    assert exact_dedup.drop_copies(repeated).count() == 3
    assert exact_dedup.drop_copies(repeated).columns == docs.columns


def test_contamination_covers_overlapping_and_short_items(spark):
    words = SENTENCE.split()
    items = spark.createDataFrame([(1, " ".join(words[5:17])), (2, "rare pair"), (3, None), (4, "")],
                                  "item_id long, text string")
    docs = table(spark, [SENTENCE.upper(), "a Rare, pair here", "rare other pair", None, ""])
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
             for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {0: (60, 12, ["1"]), 1: (4, 2, ["2"]), 2: (3, 0, []), 3: (0, 0, []), 4: (0, 0, [])}
    assert decontamination.drop_contaminated(docs, items).count() == 3
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 5


@pytest.mark.parametrize("region_rows", [1_000, 2])
def test_near_duplicates_link_through_chains(spark, monkeypatch, region_rows):
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", region_rows)
    chain = [" ".join(f"word{i}" for i in range(k, k + 60)) for k in (0, 5, 10, 15)]
    docs = table(spark, [*chain, "one", "one", None, "", "other text of its own here"])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {0: (56, 0), 1: (56, 0), 2: (56, 0), 3: (56, 0), 4: (1, 4), 5: (1, 4),
                     6: (0, 6), 7: (0, 7), 8: (2, 8)}


def test_packing_places_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    path = vocabulary("word_bpe_49k.json")
    docs = table(spark, [*ODD, *[SENTENCE + str(i) for i in range(20)]])
    rows = packing.pack(docs, path, length=64).orderBy("sequence_id", "offset").collect()
    at = 0
    for row in rows:
        assert (row["sequence_id"], row["offset"]) == divmod(at, 64)
        at += row["length"]
    library = Tokenizer.from_file(path)
    for doc in docs.collect():
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc["doc_id"])
        assert b"".join(p[1] for p in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert packing.pack(table(spark, []), path).count() == 0


@pytest.mark.parametrize("mixture, wanted", [(None, 0.75), ({"a": 1, "b": 1}, 0.5)])
def test_packing_keeps_the_mixture_across_shards(spark, monkeypatch, mixture, wanted):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1_000)
    docs = spark.createDataFrame([(i, "a b c d e f g h i", "b" if i % 4 == 0 else "a")
                                  for i in range(4_000)], "doc_id long, text string, source string")
    rows = packing.pack(docs, vocabulary("word_bpe_49k.json"), length=1_000, mixture=mixture).join(
        docs, "doc_id").groupBy("sequence_id").agg(
        (F.sum(F.when(F.col("source") == "a", F.col("length")).otherwise(0)) / F.sum("length")).alias(
            "share")).orderBy("sequence_id").collect()
    assert len(rows) == 40
    assert all(abs(r["share"] - wanted) < 0.1 for r in rows[:19])
    assert all(r["share"] > 0.95 for r in rows[21:]) == (mixture is not None)


def test_secrets_shared_by_many_owners_are_copied(spark):
    # All credentials here are made up for the test.
    rows = [(i, "see password = abcdef1 ok", f"owner{i}") for i in range(3)]
    rows += [(3, 'é Token:"zyxwvu9" password=abc', "owner0"), (4, None, None),
             (5, "x Zq81kfPz72mmQw04LsXd99 y", "owner1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["start"], s["end"], s["copied"]) for s in r["secrets"]]
             for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [(4, 22, True)], 1: [(4, 22, True)], 2: [(4, 22, True)],
                     3: [(2, 16, False)], 4: [], 5: [(2, 24, False)]}


def test_opaque_secrets_may_start_with_a_long_run_of_one_kind(spark):
    # All credentials here are made up for the test.
    secrets = ["q" * 50 + "7K", "Q" * 50 + "7k", "7" * 50 + "kQ"]
    found = secret_scan.find_secrets(table(spark, [*secrets, "q" * 60])).collect()
    assert {r["doc_id"]: len(r["secrets"]) for r in found} == {0: 1, 1: 1, 2: 1, 3: 0}


def test_licences_need_their_whole_phrase(spark):
    docs = table(spark, ["Under the MIT License, or the Apache License 2.0", "license mit", None,
                         "GNU General Public License, version 3"])
    found = {r["doc_id"]: [(p["label"], p["start"]) for p in r["places"]]
             for r in licence_scan.find_licences(docs).collect()}
    assert found == {0: [("mit", 2), ("apache", 6)], 1: [], 2: [],
                     3: [("gpl", 0), ("gpl-3.0", 1)]}


def test_grades_rank_unseen_texts(spark):
    texts = [w for i in range(20) for w in (f"awful text {i}", f"plain text {i}", f"lovely text {i}")]
    rated = table(spark, texts).withColumn("grade", (F.col("doc_id") % 3).cast("int"))
    model = quality.train_grades(rated)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    docs = table(spark, ["awful new", "plain new", "lovely new", None])
    grade = {r["doc_id"]: r["expected_grade"] for r in quality.predict_grades(docs, model, 2).collect()}
    assert grade[0] < grade[1] < grade[2]
    with pytest.raises(ValueError):
        quality.train_grades(rated.where("grade = 1"))


def test_grades_see_stems_that_a_text_repeats(spark):
    # Made-up words: all differ, and only bad texts repeat a stem.
    def text(i, stem):
        return " ".join([f"{stem}{i}x{k}" for k in range(3)] + [f"w{i}x{k}" for k in range(30)])

    texts = [text(i, "grömli" if i % 2 else f"{i}") for i in range(60)]
    rated = table(spark, texts).withColumn("grade", (1 - F.col("doc_id") % 2).cast("int"))
    docs = table(spark, [text(100, "grömli"), text(101, "101")])
    model = quality.train_grades(rated)
    chance = {r["doc_id"]: r["p_wanted"] for r in quality.predict_grades(docs, model, 1).collect()}
    assert chance[0] < 0.5 < chance[1]


def test_audit_finds_changed_missing_and_extra_records(spark):
    rows = [("a", i * 3_000_000, f"record {i}") for i in range(12)] + [("b", 0, None)]
    schema = "archive string, offset long, record string"
    damaged = [r for r in rows if r[1] != 6_000_000]
    damaged[0] = ("a", 0, "record X")
    damaged.append(("c", 5, "new"))
    one, other = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    found = {tuple(r) for r in fixity.audit(one, other).collect()}
    assert found == {("a", 0, "changed"), ("a", 6_000_000, "missing"), ("c", 5, "extra")}
    assert fixity.audit(one, one).isEmpty()


def test_audit_compares_records_without_archive_or_offset(spark):
    schema = "archive string, offset long, record string"
    one = spark.createDataFrame([(None, 0, "a"), (None, 3_000_000, "b"), ("a", None, "c")], schema)
    other = spark.createDataFrame([(None, 0, "a"), (None, 3_000_000, "X"), ("a", None, "X")], schema)
    found = {tuple(r) for r in fixity.audit(one, other).collect()}
    assert found == {(None, 3_000_000, "changed"), ("a", None, "changed")}
    assert fixity.audit(one, one).isEmpty()


def test_region_links_are_fewer_than_its_texts_and_connect_the_same_groups():
    draw = np.random.default_rng(5)
    bases = [draw.integers(0, 1 << 40, 100) for _ in range(4)]
    sets = [np.unique(np.concatenate([bases[i % 4][draw.random(100) < 0.93], bases[0][:10 * (i % 3)]]))
            for i in range(120)]

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[b] if x == label[a] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    every = [(a, b) for a in range(len(sets)) for b in range(a)
             if 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))]
    found = jaccard_join.region_links(np.arange(len(sets)), sets, 80)
    assert set(found) | {(b, a) for a, b in found} <= set(every) | {(b, a) for a, b in every}
    assert groups(found) == groups(every)
    assert len(found) < len(sets) < len(every)


def test_possible_groups_keep_all_links_together():
    draw = np.random.default_rng(3)
    base = [draw.integers(-1 << 62, 1 << 62, size) for size in (1, 7, 33, 64, 500)]
    sets = [np.unique(np.concatenate([b[draw.random(len(b)) < share], draw.integers(0, 1 << 62, 1)]))
            for b in base for share in (0.8, 0.95, 1, 1) for _ in range(6)]
    nodes, sizes = draw.permutation(len(sets)), np.array([len(s) for s in sets])
    groups = jaccard_join.possible_groups(
        nodes, sizes, [jaccard_join.parity_bits(s).tobytes() for s in sets], 80)
    for one, a in enumerate(sets):
        for other, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert groups[one] == groups[other] <= nodes[one]
    assert len(set(groups)) > len(base)
