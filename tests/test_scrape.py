"""Feed and page extraction on hand-written and rendered inputs."""

from __future__ import annotations

import datetime as dt
import html
import random

from helpers import ts

from kalam.operators import harvest as hv
from kalam.schema import FEED_POLL_SCHEMA, PAGE_FETCH_SCHEMA
from kalam.sources import feed as feed_src
from kalam.sources import pages as page_src

FEED = """<rss version="2.0"><channel>
  <item><title><![CDATA[ "Budget" “vote” ]]></title><link>https://news.example/1.html</link></item>
  <item><title>No page stored</title><link>https://news.example/2.html</link></item>
  <item><link>https://news.example/3.html</link></item>
</channel></rss>"""

PAGE = """
<ol class="breadcrumb"><li>Home</li><li> <a href="/p">سياسة</a> </li></ol>
<ul class="comment-list">
  <li class="comment even" id="comment-101">
    <div class="comment-text"> <p>Good &amp; fair</p> </div>
    <span class="comment-recat-number"> -3 </span>
    <ul class="children">
      <li class="comment" id="comment-102">
        <div class="comment-text">خبر</div><span class="comment-recat-number">١٢</span>
      </li>
    </ul>
  </li>
  <li class="comment" id="comment-103"><span class="comment-recat-number">4</span></li>
  <li class="comment" id="comment-104">
    <div class="comment-text">a<br>b</div><span class="comment-recat-number">1K</span>
  </li>
  <li class="comment"><div class="comment-text"></div></li>
</ul>
"""


def polls(spark, bodies):
    rows = [(i, ts(f"2025-03-01 0{i}:00:00"), "https://news.example/feed",
             200 if b is not None else 503, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_POLL_SCHEMA)


def pages(spark, items):
    rows = [(fid, url, ts(at), status, body) for fid, url, at, status, body in items]
    return spark.createDataFrame(rows, PAGE_FETCH_SCHEMA)


def test_feed_titles_positions_and_quarantine(spark):
    df = polls(spark, [FEED, FEED[:80], None])
    parsed = feed_src.parse_polls(df)
    entries = feed_src.feed_entries(parsed).orderBy("poll_id", "position").collect()
    assert [(e.position, e.link, e.title) for e in entries] == [
        (1, "https://news.example/1.html", "Budget “vote”"),
        (2, "https://news.example/2.html", "No page stored"),
        (3, "https://news.example/3.html", None)]
    rejected = {r.poll_id: r.reason for r in feed_src.rejected_polls(df, parsed).collect()}
    assert set(rejected) == {1, 2}
    assert rejected[2] == "no body" and rejected[1].startswith("malformed")


def test_page_comments_match_the_hand_written_page(spark):
    df = pages(spark, [(1, "https://news.example/1.html", "2025-03-01 10:00:00", 200, PAGE)])
    rows = page_src.page_comment_rows(page_src.parse_pages(spark, df)).orderBy("position").collect()
    assert [(r.position, r.id, r.user_comment, r.score, r.topic) for r in rows] == [
        (1, "101", "Good & fair", -3, "سياسة"),
        (2, "102", "خبر", 12, "سياسة"),
        (4, "104", "ab", 0, "سياسة"),
        (5, "", "", 0, "سياسة")]


def test_topic_fallbacks(spark):
    df = pages(spark, [
        (1, "u1", "2025-03-01 10:00:00", 200, "<p>no breadcrumb</p>"),
        (2, "u2", "2025-03-01 10:00:00", 200, '<ol class="x breadcrumb"><li>a</li><li> </li></ol>'),
        (3, "u3", "2025-03-01 10:00:00", 200, '<ol class="breadcrumb"><li>only</li></ol>'),
    ])
    got = {r.fetch_id: r.topic for r in page_src.page_topics(page_src.parse_pages(spark, df)).collect()}
    assert got == {1: "unknown", 2: "", 3: "unknown"}


def test_score_parsing_follows_python_int():
    from kalam.functions.html import parse_whole_number

    cases = {"+5": 5, "۴": 4, "1_000": 1000, "1.5": 0, "1,200": 0, "": 0, " -7 ": -7, "3K": 0}
    assert {k: parse_whole_number(k) for k in cases} == cases


def _render(comments, topic):
    # Builds a page from known rows; each comment may carry replies.
    def item(c):
        replies = "".join(item(r) for r in c.get("replies", []))
        children = f'<ul class="children">{replies}</ul>' if replies else ""
        return (f'<li class="comment odd" id="comment-{c["id"]}"><div class="comment-meta">x</div>'
                f'<div class="comment-text"> <p>{html.escape(c["text"], quote=False)}</p> </div>'
                f'<span class="comment-recat-number"> {c["score"]} </span>{children}</li>')
    crumb = ("" if topic is None else
             f'<ol class="breadcrumb"><li>Home</li><li> {html.escape(topic)} </li></ol>')
    return f"<html><body>{crumb}<ul class=\"comment-list\">{''.join(item(c) for c in comments)}</ul></body></html>"


def _flatten(comments):
    for c in comments:
        yield c
        yield from _flatten(c.get("replies", []))


def test_rendered_pages_round_trip(spark):
    rnd = random.Random(7)
    words = ["خبر", "sport", "a&b", "<tag>", "😂", "قءإ", "x\ny", "\"q\"", "١٢"]
    fetches, expected = [], []
    for fid in range(20):
        def make(depth):
            c = {"id": str(rnd.randrange(10_000)), "score": rnd.randrange(-50, 50),
                 "text": " ".join(rnd.choice(words) for _ in range(rnd.randrange(0, 6)))}
            if depth < 2 and rnd.random() < 0.4:
                c["replies"] = [make(depth + 1) for _ in range(rnd.randrange(1, 3))]
            return c
        comments = [make(0) for _ in range(rnd.randrange(0, 6))]
        topic = None if fid % 5 == 0 else rnd.choice(["سياسة", "رياضة", "tech"])
        fetches.append((fid, f"https://news.example/{fid}.html", "2025-03-01 10:00:00", 200,
                        _render(comments, topic)))
        for pos, c in enumerate(_flatten(comments), start=1):
            expected.append((fid, pos, c["id"], c["text"].strip(), c["score"],
                             topic.strip() if topic is not None else "unknown"))
    df = pages(spark, fetches)
    got = [(r.fetch_id, r.position, r.id, r.user_comment, r.score, r.topic)
           for r in page_src.page_comment_rows(page_src.parse_pages(spark, df)).collect()]
    assert sorted(got) == sorted(expected)


def test_latest_page_and_coverage(spark):
    df = pages(spark, [
        (1, "https://news.example/1.html", "2025-03-01 10:00:00", 200, "<p>old</p>"),
        (2, "https://news.example/1.html", "2025-03-01 11:00:00", 200, PAGE),
        (3, "https://news.example/1.html", "2025-03-01 12:00:00", 503, None),
        (4, "https://news.example/3.html", "2025-03-01 12:00:00", 404, "gone"),
    ])
    latest = {r.url: r.fetch_id for r in hv.latest_pages(df).collect()}
    assert latest == {"https://news.example/1.html": 2}
    entries = feed_src.feed_entries(feed_src.parse_polls(polls(spark, [FEED])))
    articles = hv.feed_articles(entries)
    coverage = {r.link: (r.fetches, r.ok_fetches, r.last_status, r.status)
                for r in hv.feed_page_coverage(articles, df).collect()}
    assert coverage == {
        "https://news.example/1.html": (3, 2, 503, "ok"),
        "https://news.example/2.html": (0, 0, None, "missing"),
        "https://news.example/3.html": (1, 0, 404, "failing")}
    harvested = hv.harvest(spark, articles, df).collect()
    assert len(harvested) == 4
    assert {r.article_title for r in harvested} == {"Budget “vote”"}
    assert {r.created_at for r in harvested} == {dt.datetime(2025, 3, 1, 11, 0)}


def test_growth_presence_and_articles_with_comments(spark):
    def page(n):
        items = "".join(f'<li class="comment" id="comment-{i}"><div class="comment-text">c{i}</div>'
                        f'<span class="comment-recat-number">{i}</span></li>' for i in range(n))
        return f'<ul class="comment-list">{items}</ul>'

    url = "https://news.example/1.html"
    df = pages(spark, [
        (1, url, "2025-03-01 10:00:00", 200, page(2)),
        (2, url, "2025-03-01 11:00:00", 200, page(5)),
        (3, url, "2025-03-01 11:00:00", 200, page(4)),
        (4, url, "2025-03-01 12:00:00", 503, None),
        (5, "https://news.example/2.html", "2025-03-01 10:00:00", 200, "<p>closed</p>"),
    ])
    parsed = page_src.parse_pages(spark, page_src.successful_fetches(df))
    growth = {r.fetch_id: (r.fetch_index, r.comments, r.score_total, r.new_comments)
              for r in hv.article_comment_growth(parsed).collect()}
    assert growth == {1: (1, 2, 1, 2), 2: (2, 5, 10, 3), 3: (3, 4, 6, -1), 5: (1, 0, 0, 0)}

    later = FEED.replace("Budget", "Budget update")
    entries = feed_src.feed_entries(feed_src.parse_polls(polls(spark, [FEED, later, FEED])))
    presence = {r.link: (r.polls, r.latest_title) for r in hv.feed_articles(entries).collect()}
    assert presence["https://news.example/1.html"] == (3, "Budget “vote”")
    assert presence["https://news.example/3.html"] == (3, None)

    with_comments = hv.articles_with_comments(spark, hv.feed_articles(entries), df).collect()
    assert [(r.article_url, r.comments) for r in with_comments] == [(url, 4)]


def test_feed_with_a_declared_encoding_keeps_its_titles():
    from kalam.sources.feed import rss_items

    for name in ("windows-1256", "no-such-encoding"):
        body = f'<?xml version="1.0" encoding="{name}"?><rss><channel><item><title>خبر</title></item></channel></rss>'
        assert rss_items(body)[0]["raw_title"] == "خبر"


def test_python_holds_few_pages_and_polls_at_a_time(spark):
    # Made-up bodies: 2,000 pages and polls of 100 kB in one partition, 200 MB of each.
    body = "concat('<rss>', repeat('x', 100000), '</rss>')"
    pages = spark.range(0, 2000, 1, 1).selectExpr("id AS fetch_id", "string(id) AS url", "timestamp_seconds(id) AS fetched_at", f"{body} AS html")
    polls = pages.selectExpr("fetch_id AS poll_id", "fetched_at AS polled_at", "html AS body").dropDuplicates(["poll_id"])
    for parsed in (page_src.parse_pages(spark, pages), feed_src.parse_polls(polls)):
        assert parsed.where("parse_error IS NULL").count() == 2000
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan
