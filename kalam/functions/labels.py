"""Sentiment-label and dashboard-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic display names of the sentiment labels, used by the translated view.
ARABIC_LABELS = [
    ("positive", "إيجابي"),
    ("neutral", "محايد"),
    ("negative", "سلبي"),
]


def count_label(label: str, col: str = "sentiment") -> Column:
    """Rows whose label equals ``label`` exactly (case and spaces matter)."""
    return F.count_if(F.col(col) == F.lit(label))


def two_place_percentage(total: Column, n: Column) -> Column:
    """total / n * 100 to two places, halves to even on total / n * 10000."""
    return F.rint(total / n * F.lit(10000.0)) / F.lit(100.0)


def engagement_band(mean_score: Column) -> Column:
    """Colour band of a topic's mean reaction: strict 0.6 and 0.4 cut-offs.

    A null mean falls through to red.
    """
    return (F.when(mean_score > F.lit(0.6), F.lit("green"))
            .when(mean_score > F.lit(0.4), F.lit("yellow"))
            .otherwise(F.lit("red")))


def localize_label(col: Column) -> Column:
    """Replace each English label by its Arabic name, ignoring case.

    Replacements apply one after another, so surrounding text is kept and a
    label of several words translates every one of them. Null stays null.
    """
    out = col
    for english, arabic in ARABIC_LABELS:
        out = F.regexp_replace(out, F.lit(f"(?i){english}"), F.lit(arabic))
    return out
