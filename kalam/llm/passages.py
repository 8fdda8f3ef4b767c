"""Remove repeated passages by suffix automata.

A passage is repeated if some ``WINDOW`` consecutive words of it also start
elsewhere, in the same text or another. A suffix automaton holds all substrings
of a set of reference texts and how often each occurs. Texts are streamed
through it: at every word it knows the longest match that ends there. Where the
match is long enough, the occurrences of the last ``WINDOW`` words are read off.

Here the corpus is its own reference. It is cut into shards by the content of
the passages (see ``fragments``), so a text's fragment only meets the automaton
that can match it, instead of every automaton being sent to every text. Copies
of a fragment are counted before and enter an automaton once, with their number.
All different surroundings of one anchor share an automaton.

Nulls and odd rows: a null or empty text has no words. Rows that repeat an id
are texts of their own, and so repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.fragments import compared, covered, marked_texts, repeated_fragments, runs_of
from kalam.llm.spans import find_words, span_hashes, text_slices
from kalam.llm.tables import read

WINDOW = 35
GRAM = 8
SHARD_BYTES = 400_000


class SuffixAutomaton:
    """All substrings of weighted token sequences, with their occurrences."""

    def __init__(self, sequences: Iterable[tuple[list[int], int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        last = 0
        for number, (tokens, weight) in enumerate(sequences):
            for token in tokens:
                last = self._append(last, token, weight)
            last = self._append(last, -1 - number, 0)  # no match goes on into the next sequence
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _state(self, length: int, link: int, moves: dict[int, int], count: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(count)
        return len(self.next) - 1

    def _append(self, last: int, token: int, weight: int) -> int:
        moves, link, length = self.next, self.link, self.length
        new, at = self._state(length[last] + 1, 0, {}, weight), last
        while at >= 0 and token not in moves[at]:
            moves[at][token] = new
            at = link[at]
        if at >= 0:
            target = moves[at][token]
            if length[target] != length[at] + 1:
                copy = self._state(length[at] + 1, link[target], dict(moves[target]), 0)
                link[target] = copy
                while at >= 0 and moves[at].get(token) == target:
                    moves[at][token] = copy
                    at = link[at]
                target = copy
            link[new] = target
        return new

    def occurrences(self, tokens: list[int], size: int) -> list[int]:
        """How often the ``size`` tokens from each place on occur."""
        moves, link, length = self.next, self.link, self.length
        state, matched, out = 0, 0, []
        for place, token in enumerate(tokens):
            while state and token not in moves[state]:
                state = link[state]
                matched = length[state]
            if token in moves[state]:
                state, matched = moves[state][token], matched + 1
            while length[link[state]] >= size if state else False:
                state = link[state]
                matched = length[state]
            if place >= size - 1:
                out.append(self.count[state] if matched >= size else 0)
        return out


def repeated_windows(rows: list[dict], window: int = WINDOW) -> list[tuple[list[int], list[int]]]:
    """Runs of repeated windows in each fragment of a shard."""
    alone = [(i == 0 or rows[i - 1]["anchor"] != row["anchor"]) and (i + 1 == len(rows) or rows[i + 1]["anchor"] != row["anchor"])
             for i, row in enumerate(rows)]
    known: dict[bytes, int] = {}
    tokens = [None if lone and row["n"] > 1 else [known.setdefault(word, len(known)) for word in row["content"].split()]
              for lone, row in zip(alone, rows)]
    automaton = SuffixAutomaton((words, row["n"]) for words, row in zip(tokens, rows) if words)
    return [([0], [row["windows"]]) if words is None else runs_of(np.array(automaton.occurrences(words, window)) > 1)
            for words, row in zip(tokens, rows)]


def word_units(data: np.ndarray, text: np.ndarray):
    words = find_words(data, text)
    return span_hashes(data, words.start, words.end), words.first, words.start, words.end


def without_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: the words left of every text, joined by spaces."""
    fragments = repeated_fragments(docs, word_units, WINDOW, GRAM)
    judged = compared(fragments, repeated_windows, SHARD_BYTES).drop("doc_id", "text_key", "start")
    places = fragments.drop("content").join(judged, ["anchor", "one"])

    @F.arrow_udf("struct<n_words long, n_removed long, kept string>")
    def strip(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for low, data, text in text_slices(texts):
            words, raw = find_words(data, text), data.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                gone = covered(marks[low + i], b - a)
                left = np.flatnonzero(~gone) + a
                kept = b" ".join([raw[x:y] for x, y in zip(words.start[left].tolist(), words.end[left].tolist())])
                out.append({"n_words": b - a, "n_removed": int(gone.sum()), "kept": kept.decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return marked_texts(docs, places, WINDOW).select("doc_id", strip("text", "marks").alias("s")).select("doc_id", "s.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without repeated passages."""
    return without_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
