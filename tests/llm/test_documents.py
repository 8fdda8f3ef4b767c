"""Corpus operators against brute force on small tables built here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kalam.llm import (bpe, language_model, licenses, mixing, near_copies, nearest, passages, quality, suffixes,
                       surrogates)
from kalam.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, text_key string"


def table(spark, texts, sources=("a", "b", None)):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, text, "en", sources[i % len(sources)], len(text or ""), "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 60)
    return [None, "", " \n ", "One", "one two", shared, shared, prose(2, 30) + "\n" + shared + " " + prose(3, 20),
            shared + " tail", "to " * 90, "é" * 130 + prose(4, 5), *[prose(i, 40) for i in range(10, 30)]]


def rows_of(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_mix_meets_targets_and_repeats_rows(spark, texts):
    docs = table(spark, texts)
    counts = mixing.copy_counts(docs).collect()
    assert sorted(r.doc_id for r in counts) == list(range(len(texts)))
    for source in ("a", "b", None):
        own = [r for r in counts if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert own[0].source_size == sum(len((texts[r.doc_id] or "").encode().split()) for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in counts if r.copies})


def test_rounding_keeps_the_sum_of_words():
    pick = random.Random(5)
    parts, sizes = [pick.random() for _ in range(500)], [pick.randint(1, 90) for _ in range(500)]
    ones, left, part = mixing.settle(parts, sizes, [pick.random() for _ in parts])
    total = sum(one * size for one, size in zip(ones, sizes)) + (part * sizes[left] if left >= 0 else 0)
    assert total == pytest.approx(sum(p * s for p, s in zip(parts, sizes)))


def test_quality_counts_and_outliers(spark):
    good = [prose(i, 80) for i in range(120)]
    junk = [" ".join(word + "###" for word in prose(900 + i, 80).split()) for i in range(6)]
    loop = "a b c d e f g\n" * 5
    docs = table(spark, [*good, *junk, loop, None, "short"], ("a",))
    counts = rows_of(quality.document_counts(docs))
    assert tuple(counts[126][name] for name in quality.STATISTICS) == (35, 35, 0, 4, 35)
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == set(range(120))


def test_small_groups_are_judged_by_their_language_or_all(spark):
    # The marks after the words of some texts are made up for the test.
    junk = {7: "en", 23: "en", 51: "en", 110: "xx"}
    rows = [(i, " ".join(word + "###" * (i in junk) for word in prose(i, 80).split()), "xx" if i > 105 else "en", f"s{i % 12}") for i in range(120)]
    counts = quality.document_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    out = rows_of(quality.verdicts(counts, quality.group_model(counts)))
    assert all(r.distance is not None for r in out.values())
    assert {i for i, r in out.items() if not r.kept} == set(junk)


def test_surrogates_keep_kind_and_coreference(spark):
    # Made-up addresses and numbers for the test.
    docs = table(spark, ["write to jo.doe7@mail.example.org or JO.DOE7@MAIL.EXAMPLE.ORG", "call +1 (275) 555-0100 now",
                         "jo.doe7@mail.example.org", "Frau Anna Weber and Frau Weber", None, "nothing here 12"])
    out = rows_of(surrogates.with_surrogates(docs, "key"))
    first, second = out[0].text.split()[2], out[0].text.split()[4]
    assert first != "jo.doe7@mail.example.org" and first.upper() == second and out[2].text == first
    assert [len(x) for x in first.split("@")] == [7, 16] and first.endswith(".org")
    assert out[1].text.startswith("call +1 (") and "555-0100" not in out[1].text
    names = out[3].text.split()
    assert names[1] in surrogates.NAMES["f", "latin"] and names[2] == names[5] != "Weber"
    assert out[4].text is None and out[5].text == "nothing here 12"


def test_persons_stay_apart_and_plain_names_go(spark):
    # Made-up persons of one family name, more than there are given names to draw from.
    given = ["Ada", "Clara", *[f"N{a}{b}" for a in "aeiou" for b in "lmnr"]]
    docs = table(spark, [*[f"Frau {name} Weber" for name in given], "Frau Anna Weber came. Anna Weber left, Weber said; Webern stayed."])
    out = rows_of(surrogates.with_surrogates(docs, "key"))
    new = [out[i].text.split()[1] for i in range(len(given))]
    assert len(set(new)) == len(given) and not set(new) & set(given)
    last = out[len(given)]
    _, first, family, _, again, same, _, alone, *_ = last.text.split()
    assert (again, same, alone) == (first, family, family) and family != "Weber" and last.n_replaced == 3
    assert "Anna" not in last.text and last.text.endswith("Webern stayed.")


def test_surrogates_keep_format_script_and_ordinary_words(spark):
    # Made-up persons; the card and account numbers are the usual test numbers.
    docs = table(spark, ["card 4111 1111 1111 1111 or 4111-1111-1111-1112", "pay to DE89 3704 0044 0532 0130 00 now",
                         "Mr White went to the White House. White smiled.", "Anna Weber called. Her boss Hans Meyer agreed.",
                         "Mrs Ωmega met Κυρία Παππά and Госпожа Иванова"])
    out = {i: row.text for i, row in rows_of(surrogates.with_surrogates(docs, "key")).items()}

    def luhn(number):
        digits = [int(x) for x in number if x.isdigit()][::-1]
        return sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])
    card = out[0][5:24]
    assert card != "4111 1111 1111 1111" and [len(x) for x in card.split()] == [4] * 4 and luhn(card) % 10 == 0
    account = out[1][7:-4].replace(" ", "")
    assert account.startswith("DE") and account != "DE89370400440532013000"
    assert int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1
    family = out[2].split()[1]
    assert family != "White" and out[2] == f"Mr {family} went to the White House. {family} smiled."
    words = out[3].split()
    assert words[0] in surrogates.NAMES["f", "latin"] and words[5] in surrogates.NAMES["m", "latin"]
    assert not {"Weber", "Meyer"} & set(words) and words[2:5] == ["called.", "Her", "boss"]
    _, mixed, _, _, greek, _, _, russian = out[4].split()
    assert "Α" <= mixed[0] <= "Ω" and mixed[1:].isascii() and mixed != "Ωmega"
    assert all("α" <= x <= "ω" for x in greek[1:]) and all("а" <= x <= "я" for x in russian[1:])


def test_each_session_has_its_own_key(spark):
    key = surrogates.secret_key(spark)
    assert len(key) == 64 and surrogates.secret_key(spark) == key == spark.conf.get(surrogates.KEY_SETTING)


def test_nearest_equals_all_scores(spark):
    pick = np.random.default_rng(3)
    rows = [(i, [float(x) for x in pick.normal(size=8)]) for i in range(90)] + [(90, None), (91, [float("nan")] * 8), (92, [])]
    rows[7] = (7, rows[8][1])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.filter("vec_id % 10 = 0"), block_bytes=200).collect()
    whole = {i: np.floor(256 * np.array(x)) for i, x in rows[:90]}
    for query in range(0, 90, 10):
        best = sorted(((-int(whole[query] @ (x if len(x) else 0)), i) for i, x in (whole | {92: np.zeros(8)}).items() if i != query))[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_many_queries_with_ties_are_compared_in_tasks_only(spark, monkeypatch):
    # As many queries as rows, and scores that often tie.
    rows = [(i, [float(x) for x in np.random.default_rng(i).integers(0, 3, 6)]) for i in range(300)]
    vectors = spark.createDataFrame([*rows, (None, [2.0] * 6)], "vec_id long, embedding array<double>")
    sizes = []
    plain = nearest.best_of
    monkeypatch.setattr(nearest, "best_of", lambda *args: sizes.append(1) or plain(*args))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(vectors, vectors, 3).collect()}
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    for i, scores in enumerate(x @ x.T):
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:3]
        assert [got[i, rank] for rank in (1, 2, 3)] == [(j, scores[j]) for j in best]
    assert not sizes  # nothing is compared in this process


@pytest.mark.parametrize("by_word", [True, False])
def test_repeats_equal_brute_force(spark, texts, by_word):
    size = passages.WINDOW if by_word else suffixes.WINDOW
    units = [(text or "").encode().split() if by_word else (text or "").encode() for text in texts]
    seen: dict = {}
    for i, unit in enumerate(units):
        for at in range(len(unit) - size + 1):
            seen.setdefault(tuple(unit[at:at + size]), []).append((i, at))
    out = rows_of((passages.without_passages if by_word else suffixes.without_strings)(table(spark, texts)))
    for i, unit in enumerate(units):
        gone = {at + k for at in range(len(unit) - size + 1) for k in range(size)
                if (len(found := seen[tuple(unit[at:at + size])]) > 1 if by_word else seen[tuple(unit[at:at + size])][0] != (i, at))}
        left = [x for at, x in enumerate(unit) if at not in gone]
        assert out[i].n_removed == len(gone)
        assert out[i].kept == (b" ".join(left).decode() if by_word else bytes(left))


def test_license_labels(spark):
    out = rows_of(licenses.license_labels(table(spark, [
        "x\nLicensed under CC BY-NC 4.0.", "GNU General Public License, version 3. All rights reserved", "Cc  BY", "license", None, ""])))
    assert [out[i].labels for i in range(6)] == ["cc-by,cc-by-nc-4.0", "gpl,gpl-3.0,reserved", "cc-by", "", "", ""]
    assert (out[0].first_word, out[1].n_base, out[1].last_word, out[4].n_words, out[4].first_word) == (3, 2, 6, 0, None)


def test_short_notices_and_headers(spark):
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    out = rows_of(licenses.license_labels(table(spark, [
        "Released under the MIT License.", header.format("", 3), header.format("", 2), header.format("Lesser ", 3), "Learn at MIT. License plates"])))
    assert [out[i].labels for i in range(5)] == ["mit", "gpl,gpl-3.0", "gpl,gpl-2.0", "gpl,lgpl", ""]


def test_backoff_probabilities_sum_to_one_and_beat_single_words(spark):
    lines = [" ".join(f"w{int(x)}" for x in np.random.default_rng(i).exponential(300, 40)) for i in range(150)]
    model = language_model.trained(table(spark, lines))
    # More words than any fixed set of frequent ones would hold, and every pair is counted.
    tokens = [["", *line.split(), ""] for line in lines]
    assert model.kinds == len({word for line in tokens for word in line})
    assert model.pairs.count() == len({pair for line in tokens for pair in zip(line, line[1:])}) > 5000
    lower = {r.word: r.lower for r in model.words.collect()}
    assert sum(lower.values()) + model.unknown * model.unseen == pytest.approx(1)
    seen: dict = {}
    for r in model.pairs.collect():
        seen.setdefault(r.previous, {})[r.word] = r.upper
    for r in model.weights.collect():
        after = seen[r.previous]
        rest = sum(p for word, p in lower.items() if word not in after) + model.unknown * model.unseen
        assert sum(after.values()) + r.backoff * rest == pytest.approx(1)
    docs = table(spark, [None, "", *["the cat sat on the mat and the dog sat on the rug"] * 60])
    scores = [r for r in language_model.text_scores(docs).collect() if r.held_out and r.n_tokens > 1]
    assert scores and sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_scores_do_not_depend_on_slices_and_store_less_than_the_texts(spark, monkeypatch):
    texts = [" ".join(f"w{int(x)}" for x in np.random.default_rng(i).exponential(300, 400)) for i in range(300)]
    docs = table(spark, [None, "", *texts])
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored():
        return sum(file.stat().st_size for file in root.rglob("*.parquet"))
    before = stored()
    whole = rows_of(language_model.text_scores(docs))
    assert 0 < stored() - before < sum(map(len, texts))
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 9000)
    cut = rows_of(language_model.text_scores(docs))
    assert len(cut) == len(docs.collect()) and any(r.held_out for r in cut.values())
    for i, row in whole.items():
        assert cut[i][:6] == row[:6] and cut[i][6:] == pytest.approx(row[6:])


def test_discounts_depend_on_ratios_alone():
    kinds = {1: 600, 2: 200, 3: 100, 4: 60, 5: 40, 6: 28}
    large = language_model.discounts({r: n * 10**6 for r, n in kinds.items()})
    assert large == pytest.approx(language_model.discounts(kinds)) and large[0] == pytest.approx((2 / 3 - 0.28) / 0.72)


def test_near_copies_equal_brute_force(spark):
    base = prose(7, 120).split()
    texts = [None, "", "one", "One", *[" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 120, 6)], prose(8, 50)]
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = table(spark, texts)
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(group))


def test_one_document_of_a_group_stays(spark):
    words = prose(8, 60).split()
    text, near = " ".join(words), " ".join(words[:30] + ["new"] + words[31:])
    rows = [(3, text), (3, text), (3, near), (9, text), (5, prose(9, 50)), (None, None), (7, ""), (8, "")]
    docs = spark.createDataFrame([(i, text, "en", "a", 0, "x", "kept") for i, text in rows], SCHEMA)
    out = near_copies.unique_documents(docs)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == {3: 1, 5: 1, None: 1, 7: 1, 8: 1}
    assert {r.text_key for r in out.collect()} == {"kept"}


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_definition(spark)
    library = Tokenizer.from_str(definition)
    texts = [None, "", "Hello WORLD's  it is", "<|endoftext|>a<|startoftext|>", "É İ ΑΣ 日本語 😀 ½", "x" * 400, "a\x1cb\x85c"]
    out = rows_of(bpe.encoded(table(spark, texts), definition))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(out[i].tokens.ids, "<u4").tolist() == ids
        assert out[i].tokens.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_tables(spark):
    docs = table(spark, []).withColumn("more", F.lit(1))
    for job in (mixing.mixed_documents, quality.good_documents, lambda docs: surrogates.with_surrogates(docs, "key"), passages.without_passages,
                suffixes.without_strings, licenses.license_labels, language_model.text_scores, near_copies.unique_documents):
        assert job(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(vectors, vectors).count() == 0


def test_sha_of_tokens_is_stable(spark):
    out = bpe.token_digests(table(spark, [None]), bpe.tokenizer_definition(spark)).first()
    assert out.ids_sha256 == out.decoded_sha256 == hashlib.sha256(b"").hexdigest() and os.environ["TOKENIZER_DIR"]
