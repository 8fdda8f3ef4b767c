"""Properties of the latest-version view and the upsert, on random logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kalam.operators import latest, stores, topics
from kalam.schema import COMMENT_COLUMNS, MASTER_SCHEMA, OBSERVATION_SCHEMA

IDS = st.sampled_from(["", "1", "007", "7", "x"])
TOPICS = st.sampled_from([None, "", "unknown", "a", "b"])
LABELS = st.sampled_from([None, "positive", "negative", "neutral", "Positive", " neutral"])
SCORES = st.one_of(st.none(), st.integers(-5, 5))
BASE_TIME = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

observation = st.tuples(IDS, TOPICS, SCORES, LABELS)


def _log_rows(items):
    rows = []
    for seq, (cid, topic, score, label) in enumerate(items):
        row = (seq, cid, "T", "u", f"text {seq}", topic, score,
               BASE_TIME + dt.timedelta(minutes=seq), label)
        rows.append(row)
        if seq % 7 == 3:
            rows.append(row)  # a retried write: the same row again
    return rows


def _master_rows(items):
    out = {}
    for cid, topic, score, label in items:
        out[cid] = (cid, "M", "u", "stored", topic, score, BASE_TIME, label)
    return list(out.values())


def _expected(master, log):
    current = {r[0]: r for r in master}
    for r in sorted(log, key=lambda r: r[0]):
        current[r[1]] = r[1:]
    # Spark returns session-time (UTC) timestamps without a zone.
    naive = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
             for r in current.values()]
    return sorted(naive, key=lambda r: r[0])


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, max_size=25), st.lists(observation, max_size=6),
       st.integers(1, 5))
def test_latest_view_matches_brute_force(spark, log_items, master_items, parts):
    log_rows, master_rows = _log_rows(log_items), _master_rows(master_items)
    log = spark.createDataFrame(log_rows, OBSERVATION_SCHEMA).repartition(parts)
    master = spark.createDataFrame(master_rows, MASTER_SCHEMA)
    got = latest.current_comments(log, master).select(*COMMENT_COLUMNS)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == \
        _expected(master_rows, log_rows)
    # Upserting the same log again, or in two pieces, changes nothing.
    once = stores.upsert_master(master, log)
    assert sorted(once.collect()) == sorted(stores.upsert_master(once, log).collect())
    split = stores.upsert_master(stores.upsert_master(master, log.where("seq < 10")),
                                 log.where("seq >= 10"))
    assert sorted(once.collect()) == sorted(split.collect())
    # Label counts never exceed the mentions of a topic.
    for r in topics.trending_topics(got).collect():
        assert r.positive_count + r.negative_count + r.neutral_count <= r.times_mentioned


WORDS = ["good", "news", "bad", "خبر"]
ALPHABET = "abcdGOODnews خبرقءإ،؟!?,.;:-_'\"()\t\n 😂"


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60)), max_size=12),
       st.integers(1, 8))
def test_tokens_match_python_and_padding_is_exact(spark, texts, maxlen):
    from pyspark.sql import functions as F

    from kalam.functions.text import TOKEN_FILTERS
    from kalam.operators.sentiment import encode_tokens, pad_ids
    from kalam.schema import VOCABULARY_SCHEMA

    vocab = {w: i + 1 for i, w in enumerate(WORDS)}
    comments = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                                     "id string, user_comment string")
    enc = encode_tokens(comments, spark.createDataFrame(list(vocab.items()), VOCABULARY_SCHEMA))
    got = {int(r.id): (r.token_ids, r.padded) for r in
           enc.withColumn("padded", pad_ids(F.col("token_ids"), maxlen)).collect()}
    table = str.maketrans({c: " " for c in TOKEN_FILTERS})
    for i, text in enumerate(texts):
        pieces = [w for w in (text or "").lower().translate(table).split(" ") if w]
        ids = [vocab[w] for w in pieces if w in vocab]
        padded = ids[-maxlen:] if len(ids) >= maxlen else [0] * (maxlen - len(ids)) + ids
        assert got[i] == (ids, padded)
        assert len(got[i][1]) == maxlen
