"""Near words and their forms against a comparison of all words, on words made up for the test."""

import random
from collections import Counter

import pytest

from cadenza.llm import spelling_variants as variants

SCHEMA = "doc_id long, text string, word int, n string, id int"


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_forms(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if one_apart(word, w)]
        near[word] = len(close)
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None))
    return rows


@pytest.mark.parametrize("range_words", [50_000, 5])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, range_words):
    monkeypatch.setattr(variants, "RANGE_WORDS", range_words)
    monkeypatch.setattr(variants, "COUNTED_WORDS", 20)
    draw = random.Random(range_words)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(150)}
    words |= {"letter", "leter", "lettter", "letterx", "xletter", "a" * 3000, "a" * 2999}
    counts = {w: draw.choice([1, 2, 3, 4, 7, 15, 40]) for w in sorted(words)}
    texts = [" ".join([w, w.replace("a", "A")][i % 2] for w, n in counts.items() if n > i)
             for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate([*texts, None, "", "12"])],
                                 SCHEMA)
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = variants.spelling_variants(docs).collect()
    assert len(found) == len(kept)
    assert set(map(tuple, found)) == expected_forms(kept)


def test_pairs_of_a_large_range_are_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(variants, "PASSED_WORDS", 10)
    sizes = spark.sparkContext.accumulator(0)

    def counted(part, paths):
        sizes.add(1)
        assert len(part) == len(paths) <= 10
        return part[["word"]]

    words = spark.createDataFrame([(f"word{i:03}", i) for i in range(95)], "word string, n long")
    rows = variants.number_nodes(words, "word", counted, "word string").collect()
    assert [r["word"] for r in sorted(rows)] == [f"word{i:03}" for i in range(95)]
    assert sizes.value == 10


def test_capital_accents_are_letters_of_their_own(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE École école-école école " * 2 + "x×÷ÿxy " * 3, 1, "", 1)], SCHEMA)
    found = {r["word"]: (r["n"], r["form"]) for r in variants.spelling_variants(docs).collect()}
    assert found == {"École": (4, None), "école": (6, None), "x×÷ÿxy": (3, None)}
    assert Counter(found) and variants.spelling_variants(docs.limit(0)).count() == 0
