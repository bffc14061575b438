"""Spelling variants against a brute-force version."""

from __future__ import annotations

import random

from userprism.llm.spelling import near_words, spelling_variants, word_counts


def one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    made = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 3, 20, 200, 2000]) for _ in range(900)}
    words = spark.createDataFrame([*((w, n, 0) for w, n in made.items()), (None, 5, 0), ("x", None, 0)], "word string, n long, form int")
    rows = {r.word: r for r in spelling_variants(words.repartition(3)).collect()}
    assert rows.keys() == made.keys()
    forms = {}
    for word, n in made.items():
        near = [w for w in made if one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-made[w], w), default=None)
        forms[word] = best if best is not None and made[best] >= 10 * n else None
        assert (rows[word].n, rows[word].n_near, rows[word].form) == (n, len(near), forms[word]), word
        assert rows[word].form_n == (made[forms[word]] if forms[word] else None)
    for word in made:
        root = word
        while forms[root]:
            root = forms[root]
        assert rows[word].root == root


def test_word_counts(spark):
    long = "Wörterbuch " * 20_000
    texts = [None, "", "Abcdefg abcdefg ABCDEFG", "ÀBCDEFG àbcdefg àbcdefg", "abcdef abcdef", long, "seltenes"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    assert {r.word: r.n for r in word_counts(docs, room=2).collect()} == {"abcdefg": 3, "àbcdefg": 2, "wörterbuch": 20_000}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert near_words(none).count() == 0 and spelling_variants(none).count() == 0
