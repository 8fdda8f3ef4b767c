"""kalam: reader-comment analytics on Spark.

The package turns the raw forms in which a news site's reader comments arrive
(RSS feed polls, fetched article pages, Kafka comment records, an append-only
observation log and a master store) into the tables a newsroom dashboard
needs: the latest version of every comment, trending topics, sentiment shares,
audits of re-scraped comments, and a pluggable sentiment model.

Layout
------
- ``sources``: typed readers for every input, RSS and HTML extraction, Kafka
  record decoding and the CSV snapshot format.
- ``functions``: column expressions shared by the jobs (text cleaning, number
  parsing, labels, tokenising).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (latest row per id,
  topic aggregates, history audits, sentiment scoring, store upserts).
- ``plans``: one job per published query, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and dashboard
  jobs, idempotent per micro-batch.
"""

__version__ = "0.1.0"
