"""Spelling variants against comparing all words with each other; the words are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from wardcast.llm import variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def brute_force(counts, ratio=5):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        usual = bool(near) and -near[0][0] >= ratio * n
        forms[word] = near[0][1] if usual else None
        rows[word] = (n, len(near), -near[0][0] if usual else None)
    found = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        found.append((word, forms[word], root, n, n_near, form_n))
    return sorted(found)


def group(spark, counts, **options):
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    return sorted(tuple(r) for r in variants.spelling_variants(table, **options).collect())


def test_equals_comparing_all_words(spark):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abñ×Éz"), size)) for size in (6, 6, 7, 8) for _ in range(120)}
    counts = {w: int(5 ** rng.integers(1, 6)) for w in sorted(words)}  # many ties and chains of forms
    assert any(len({r[1], r[2]}) == 2 and r[1] for r in brute_force(counts))
    assert group(spark, counts) == brute_force(counts)


def test_long_chains_and_odd_words(spark):
    counts = {"a" * 6 + "b" * i: 10 ** (9 - i) for i in range(8)} | {"\U0001F600letter": 1, "letter": 9, "lettre": 3, "l": 9, "": 50, "x" * 3000: 2, "x" * 2999: 70, "x" * 9 + "y" + "x" * 2990: 1}
    counts |= {"wide" * 8: 3, "wide" * 8 + "r": 20, "wide" * 7 + "wid": 400, "w1de" + "wide" * 7: 1, "wide" * 8 + "st": 4}
    counts |= {"zyx" * 10 + "w" * i: 7**i for i in range(-1, 4)} | {"zyx" * 9 + "zy": 2}
    assert group(spark, counts) == brute_force(counts)
    assert group(spark, {"single": 3}) == [("single", None, "single", 3, 0, None)]
    with pytest.raises(ValueError):
        group(spark, counts, ratio=1)


def test_words_of_documents(spark):
    texts = [(1, "Éclair ÉCLAIR éclair naïveté's"), (2, None), (3, ""), (None, "x-Lengthy÷words 123abcdef_ghijkl"), (1, "short Éclair")]
    words = variants.document_words(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert Counter(r["word"] for r in words.collect()) == Counter(["Éclair"] * 3 + ["éclair", "naïveté", "lengthy÷words", "abcdef", "ghijkl"])
    assert {tuple(r) for r in variants.word_counts(words, 7, 1).collect()} == {("naïveté", 1), ("lengthy÷words", 1)}
    assert variants.spelling_variants(variants.word_counts(words, 6, 99)).count() == 0


def test_neighbours_are_listed_once(spark):
    word = "121103"
    made = {word[:i] + c + word[i + k :] for i in range(7) for k in (0, 1) for c in ["", "0", "1", "2", "3"] if i + k <= 6}
    table = spark.createDataFrame([("x", 6, int("1" + word, 4))], "word string, size int, form bigint")
    found = [r["form"] for r in variants.neighbourhood(table).collect()]
    assert sorted(found) == sorted(int("1" + m, 4) for m in made)
