"""Text expressions shared by the scrape, dashboard and model jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() holds: the set that a
# stripped scrape value has removed at both ends. Spark's plain trim() only
# removes ASCII spaces, so the jobs use btrim() with this set.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Characters the tokenizer turns into spaces before splitting (the fitted
# tokenizer's filter list: ASCII punctuation except the apostrophe, plus tab
# and newline).
TOKEN_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def strip_ws(col: Column | str) -> Column:
    """Strip Unicode white space at both ends, as Python's str.strip() does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def clean_title(col: Column | str) -> Column:
    """Remove every ASCII double quote, then strip white space.

    Only U+0022 is removed; curly quotes and guillemets are part of the title.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.replace(c, F.lit('"'), F.lit("")))


def tokenize(col: Column | str) -> Column:
    """Split a text into lower-case words the way the fitted tokenizer does.

    Null reads as ''. Lower-case, turn the filter characters into spaces,
    split on single spaces and drop empty pieces. Arabic punctuation, other
    white space and emoji stay inside words.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.coalesce(c, F.lit("")))
    spaced = F.translate(text, TOKEN_FILTERS, " " * len(TOKEN_FILTERS))
    return F.filter(F.split(spaced, " "), lambda w: w != F.lit(""))
