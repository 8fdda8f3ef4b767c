"""Documents rearranged for infilling, against a plain computation."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from kalam.llm import infilling

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_equal_a_plain_computation(spark):
    texts = [None, "", " ", "\n\t ", "one", " one", "one two ", "é ü\x85ñ 日本語 😀😀 a", "a <P> b", "<S", "<P <S <M> x", "\x1c\x1f a",
             "word " * 3000, "x" * 5000 + " é" * 700, " " * 300 + "end", "a" * 64 + " " + "b" * 63 + " c", "<S> and < P>"]
    rows = [(i, texts[i % len(texts)], "n", "cut") for i in range(40 * len(texts))] + [(None, "no id at all", "n", "cut"), (3, "one two", "n", "cut")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut string")
    out = infilling.infilled(docs).withColumn("back", infilling.restored(F.col("form"), F.col("output"))).collect()
    assert (sorted(((r.doc_id, r.back), (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in out if r.doc_id is not None)
            == sorted(((i, text or ""), expected(i, text)) for i, text, *_ in rows if i is not None))
    assert [r.output for r in out if r.doc_id is None] == [expected(None, "no id at all")[4]]
    assert {r.form for r in out} == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert infilling.infilled(spark.createDataFrame([], "doc_id long, text string")).count() == 0
