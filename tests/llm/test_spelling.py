"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kalam.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def variants(rng, word):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:], word[:at] + rng.choice("abé") + word[at + 1:]])


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    out = {"".join(rng.choices("abé", k=rng.randint(6, 11))) for _ in range(250)} | {"a" * 6, "a" * 7, "a" * 8, "ab" * 40, "ab" * 40 + "a"}
    for _ in range(3):
        out |= {new for word in sorted(out)[::2] if len(new := variants(rng, word)) >= 6}
    return {word: rng.choice([5, 6, 9, 30, 160, 900]) for word in sorted(out)}


@pytest.mark.parametrize("most", [20_000, 8])
def test_near_words_equal_all_pairs(spark, words, most):
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = Counter(tuple(r) for r in spelling.near_words(table, most).collect())
    assert got == Counter((a, b, words[b]) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark, words):
    rows = [(word,) for word, n in words.items() for _ in range(n)] + [(None,), ("",), ("short",), *[("seldom",)] * 4]
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    near = {a: sorted((-words[b], b) for b in words if one_edit(a, b)) for a in words}
    form = {a: near[a][0][1] if near[a] and -near[a][0][0] >= 5 * words[a] else None for a in words}
    assert any(form[form[a]] for a in words if form[a])
    for a in words:
        root = a
        while form[root]:
            root = form[root]
        assert got.pop(a) == (form[a], root, words[a], len(near[a]), words[form[a]] if form[a] else None)
    assert not got


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Straße-STRASSE Élan ÉLANVITAL x1abcdef2", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert sorted(r.word for r in spelling.document_words(docs).collect()) == ["abcdef", "strasse", "straße", "Élanvital"]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
