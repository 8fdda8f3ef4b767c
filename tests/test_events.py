"""Comment-record decoding, quarantine, encoding and keyed partitioning."""

from __future__ import annotations

import json
from collections import Counter

from helpers import observations, ts

from kalam.schema import KAFKA_RECORD_SCHEMA
from kalam.sources import events as ev


def records(spark, values, topic="news.comments.sport"):
    rows = [(topic, 0, i, ts("2025-03-01 10:00:00"), "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_decode_accepts_and_rejects(spark):
    # Made-up records, some deliberately broken.
    values = [
        '{"id":"1","user_comment":"\\u062e\\u0628\\u0631","topic":"sport","score":3,'
        '"created_at":"2024-11-26 10:00:00.123"}',
        '{"id":"2","score":"12","created_at":"2024-11-26T10:00:00"}',
        "{bad",
        None,
        '{"id":"3","comment":"x","extra":1,"created_at":"2024-11-26T10:00:00.5Z"}',
        '{"id":4}',
        '{"id":"5","score":2147483648}',
        '{"id":"6","created_at":"26/11/2024"}',
        "[1, 2]",
    ]
    df = records(spark, values)
    good = {r.offset: r for r in ev.decode_records(df).collect()}
    assert set(good) == {0, 4}
    assert good[0].user_comment == "خبر" and good[0].score == 3
    assert str(good[0].created_at) == "2024-11-26 10:00:00.123000"
    assert good[4].user_comment is None and str(good[4].created_at) == "2024-11-26 10:00:00.500000"
    bad = {r.offset for r in ev.rejected_records(df).collect()}
    assert bad == {1, 2, 3, 5, 6, 7, 8}
    other = records(spark, ['{"id":"9"}'], topic="news.audit")
    assert ev.decode_records(other).count() == 0 and ev.rejected_records(other).count() == 0


def test_encode_then_decode_gives_the_rows_back(spark):
    rows = [(1, "007", "sport", 5, "2025-03-01 10:00:00.123456", "positive", 'قال "لا"\n😂'),
            (2, "8", None, None, "2025-03-01 11:00:00", None, None),
            (2, "8", None, None, "2025-03-01 11:00:00", None, None)]
    log = observations(spark, rows)
    encoded = ev.encode_records(spark, log)
    assert encoded.count() == 2
    assert {r.kafka_topic for r in encoded.collect()} == {"news.comments.a.html"}
    back = ev.decode_values(spark, encoded).where("reason IS NULL")
    got = {(r.id, r.user_comment, r.topic, r.score, r.created_at) for r in back.collect()}
    want = {(r.id, r.user_comment, r.topic, r.score, r.created_at)
            for r in log.dropDuplicates(["seq"]).collect()}
    assert got == want


def test_keyed_offsets_are_dense_and_ordered(spark):
    from kalam.operators.sequence import positions_in_groups

    rows = [(i, str(i), "t", 1, "2025-03-01 10:00:00", "positive") for i in range(200)]
    keyed = ev.key_by_article(observations(spark, rows), partitions=4).collect()
    by_part = {}
    for r in keyed:
        by_part.setdefault(r.partition, []).append((r.seq, r.offset))
    for items in by_part.values():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))
    # Narrow ranges force the offsets to cross range boundaries.
    df = spark.createDataFrame([(i % 3, i) for i in range(100)], "g int, seq bigint")
    small = positions_in_groups(df, "g", "seq", width=7).collect()
    for g in range(3):
        seqs = sorted(r.seq for r in small if r.g == g)
        assert sorted((r.seq, r.offset) for r in small if r.g == g) == \
            [(s, i) for i, s in enumerate(seqs)]


def test_replay_audit(spark):
    df = records(spark, ['{"id":"1"}', '{"id":"2"}', '{"id":"1"}', None, None])
    got = ev.replay_audit(df).collect()
    assert len(got) == 1 and got[0].deliveries == 2 and got[0].first_offset == 0
    assert json.loads(got[0].value) == {"id": "1"}
    assert Counter(r.value for r in df.collect())['{"id":"1"}'] == 2


def test_only_a_single_json_object_and_a_whole_time_are_accepted(spark):
    # Made-up records for the test, most of them deliberately malformed.
    values = ['{"id":"1"}', '{"id":"1"} trailing', '{"id":"2"}{"id":"3"}', '{"id":"4"}, {"id":"5"}', '{"id":"6"}]',
              '{"created_at":"2025-03-01 10:00:00\\n"}', '{"created_at":"2025-03-01 10:00:00.1234567891"}']
    from datetime import datetime

    from kalam.sources import events

    records = spark.createDataFrame([("news.comments.a", 0, i, datetime(2025, 3, 1), None, value) for i, value in enumerate(values)],
                                    "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    assert {row.offset for row in events.decode_records(records).collect()} == {0, 6}
    assert {row.offset for row in events.rejected_records(records).collect()} == {1, 2, 3, 4, 5}
