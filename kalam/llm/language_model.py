"""Score texts with a Katz backoff model trained on the corpus.

The model predicts each word from the one before it. Counts of word pairs are
discounted by Good-Turing, and what this frees goes to the pairs never seen, in
proportion to how frequent their second word is. The backoff weights are exact:
after every word the probabilities sum to one.

All pairs of all words count. There are nearly as many of them as words, so what
moves is kept small. The texts are cut into slices of about a million words. Each
slice sends the hashes of its distinct words and pairs once, sorted and packed, to
where they are summed over the corpus. The sums come back in the order in which
they were asked for, so they need no keys, and the slice scores its own texts. A
word or pair counts once per slice at most, so frequent ones weigh on no task.

Nulls and odd rows: a null or empty text is only its end. Rows that repeat an id
are scored each by itself. Without any training text all words are unknown.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.spans import LOWER, find_words, mix, span_hashes, text_slices
from kalam.llm.tables import read, saved, with_text_key

DISCOUNTED = 5
END = np.uint64(1)
FOLD, FOLDS = 0, 10
SLICE_TOKENS = 1 << 20
WORDS, PAIRS, AFTER = range(3)  # what a slice asks for: counts of words, of pairs, and what follows a word

ROWS = "doc_id array<long>, text_key array<long>, held_out array<boolean>, size array<long>"
SLICE = f"{ROWS}, tokens long, words binary, at binary"
QUESTION = "slice long, kind int, part int, keys binary, sums binary"
ANSWER = "slice long, kind int, part int, found binary"
COUNTED = f"{ANSWER}, total long, kinds long, low array<long>"


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == FOLD, F.lit(False))


def tokens_of(data: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end after each text, and the number of tokens per text."""
    words = find_words(LOWER[data], text)
    hashes = span_hashes(LOWER[data], words.start, words.end)
    return np.insert(hashes, words.first[1:], END), np.diff(words.first) + 1


def before(tokens: np.ndarray, size: np.ndarray, end: int) -> np.ndarray:
    """The token before each token; a text begins after an ``end``."""
    out = np.concatenate(([end], tokens[:-1])).astype(tokens.dtype)
    out[np.cumsum(size) - size] = end
    return out


def packed(values: np.ndarray) -> bytes:
    """Eight-byte numbers in few bytes: those of equal weight stand together, where many are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).reshape(-1)


def packed_rising(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def discounts(of_count: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts up to ``DISCOUNTED``, from how many items have each count."""
    n = np.array([of_count.get(r, 0) for r in range(1, DISCOUNTED + 2)], float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (DISCOUNTED + 1) * n[-1] / n[0]
        factor = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    return np.where((factor > 0) & (factor < 1), factor, r / (r + 1))  # too few data for an estimate


def discounted(n: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Counts less their discount."""
    return n * np.concatenate(([0.0], factor, [1.0]))[np.minimum(n, DISCOUNTED + 1)]


def sliced(docs: DataFrame) -> DataFrame:
    """Texts as slices: their distinct words, sorted by hash, and for each token the place of its word."""
    row = ["doc_id", "text_key", "held_out"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def one() -> pa.RecordBatch:
            rows = pa.Table.from_batches([rows for rows, _, _ in waiting])
            words, at = np.unique(np.concatenate([word for _, word, _ in waiting]), return_inverse=True)
            size = np.concatenate([size for _, _, size in waiting])
            lists = [rows[name].to_pylist() for name in row] + [size.tolist()]
            return pa.record_batch([*[pa.array([x], pa.list_(t)) for x, t in zip(lists, [pa.int64(), pa.int64(), pa.bool_(), pa.int64()])],
                                    pa.array([count]), pa.array([packed_rising(words)]), pa.array([packed(at.astype(np.int64))])],
                                   names=[*row, "size", "tokens", "words", "at"])

        for batch in batches:
            for low, data, text in text_slices(batch["text"]):
                word, size = tokens_of(data, text)
                waiting.append((batch.slice(low, len(size)).select(row), word, size))
                count += len(word)
                if count >= SLICE_TOKENS:
                    yield one()
                    waiting, count = [], 0
        if waiting:
            yield one()
    return saved(docs.select(*row, "text").mapInArrow(cut, SLICE).withColumn("slice", F.monotonically_increasing_id()), "slices")


class Slice:
    """The tokens of one slice and its distinct pairs, sorted by hash."""

    def __init__(self, row: dict):
        self.row = row
        self.words = unpacked_rising(row["words"])
        self.at = unpacked(row["at"], np.int64)
        self.size = np.array(row["size"])
        self.previous = before(self.at, self.size, int(np.searchsorted(self.words, END)))
        pairs = mix(mix(self.words + np.uint64(1))[self.previous] + self.words[self.at])
        self.pairs, self.first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)

    @cached_property
    def learned(self) -> np.ndarray:
        return np.repeat(~np.array(self.row["held_out"], bool), self.size)


def questions(slice_id: int, kind: int, keys: np.ndarray, sums: list[np.ndarray], parts: int) -> Iterator[tuple]:
    """Rising keys with what the slice adds to their sums, cut into ranges of hashes."""
    edges = np.searchsorted(keys, np.array([(part << 64) // parts for part in range(1, parts)], np.uint64))
    for part, (low, high) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if low < high:
            yield slice_id, kind, part, packed_rising(keys[low:high]), packed(np.concatenate([x[low:high] for x in sums]))


def asked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all slices of a range, a row each, with where each key stood first, the place of each asked key and where slices end."""
    keys = [unpacked_rising(x.as_py()) for x in table["keys"]]
    ends = np.cumsum([len(x) for x in keys])
    sums = np.concatenate([unpacked(x.as_py(), kind).reshape(-1, len(k)) for x, k in zip(table["sums"], keys)], axis=1)
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return np.array([np.bincount(at, x, len(first)) for x in sums]), first, at, ends


def answered(table: pa.Table, found: list[np.ndarray], ends: np.ndarray) -> pa.Table:
    """What was found for each asked key, as one answer to each slice."""
    blobs = [packed(np.concatenate(x)) for x in zip(*[np.split(values, ends[:-1]) for values in found])]
    return table.select(["slice", "kind", "part"]).append_column("found", pa.array(blobs, pa.binary()))


def table_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(x, t) for x, t in zip(columns, types)], names=names)


def question_table(rows: Iterator[tuple]) -> pa.Table:
    return table_of(rows, ["slice", "kind", "part", "keys", "sums"], [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()])


def counts_of(slices: DataFrame, parts: int) -> DataFrame:
    """For each slice, how often its words and pairs occur in all training texts.

    An answer is twice the count, and one more in the one slice that stands for the
    word or pair when each is to be taken once.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = Slice(row)
                for kind, keys, at in ((WORDS, own.words, own.at), (PAIRS, own.pairs, own.pair)):
                    n = np.bincount(at[own.learned], minlength=len(keys))
                    yield from question_table(questions(row["slice"], kind, keys, [n], parts)).to_batches()

    def count(table: pa.Table) -> pa.Table:
        (n,), first, at, ends = asked(table, np.int64)
        n = n.astype(np.int64)
        found = 2 * n[at]
        found[first] += 1
        low = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist()
        rest = len(table) - 1
        out = answered(table, [found], ends)
        for name, value, none in (("total", int(n.sum()), 0), ("kinds", int((n > 0).sum()), 0), ("low", low, [0] * len(low))):
            out = out.append_column(name, pa.array([value] + [none] * rest))
        return out
    return saved(slices.mapInArrow(ask, QUESTION).groupBy("kind", "part").applyInArrow(count, COUNTED), "slice-counts")


class Rates(NamedTuple):
    """What all slices need to know: sums over the training texts and Good-Turing factors."""

    total: int
    kinds: int
    unseen: float
    unknown: float
    whole: float
    of_words: np.ndarray
    of_pairs: np.ndarray

    def lower(self, count: np.ndarray) -> np.ndarray:
        """The probability by itself of words that occur so often."""
        return np.where(count > 0, discounted(count, self.of_words) / self.whole, self.unknown)


def rates_of(counts: DataFrame) -> Rates:
    low = [F.sum(F.col("low")[r]).alias(f"low{r + 1}") for r in range(DISCOUNTED + 1)]
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("total").alias("total"), F.sum("kinds").alias("kinds"), *low).collect()}
    of_words, of_pairs = ({r: sums[kind][f"low{r}"] if kind in sums else 0 for r in range(1, DISCOUNTED + 2)} for kind in (WORDS, PAIRS))
    total, kinds = (sums[WORDS]["total"], sums[WORDS]["kinds"]) if sums else (0, 0)
    factor = discounts(of_words)
    # So many words are still unseen, by the numbers of words seen once and twice.
    unseen = max(of_words[1] ** 2 / (2 * max(of_words[2], 1)), 1.0)
    freed = sum((1 - factor[r - 1]) * r * of_words[r] for r in range(1, DISCOUNTED + 1))
    whole = total - freed + max(freed, 1.0)  # something is left even if no count was low
    return Rates(total, kinds, unseen, max(freed, 1.0) / whole / unseen, whole, factor, discounts(of_pairs))


class Known(Slice):
    """A slice with the answers to its questions."""

    def __init__(self, row: dict, answers: pa.Table, rates: Rates):
        super().__init__(row)
        found: dict[int, list[bytes]] = {}
        for answer in answers.select(["kind", "part", "found"]).sort_by([("kind", "ascending"), ("part", "ascending")]).to_pylist():
            found.setdefault(answer["kind"], []).append(answer["found"])
        words, pairs = (np.concatenate([unpacked(x, np.int64) for x in found[kind]]) for kind in (WORDS, PAIRS))
        self.count, self.n = words >> 1, pairs >> 1
        self.own_word, self.own_pair = (words & 1 > 0) & (self.count > 0), (pairs & 1 > 0) & (self.n > 0)
        self.lower = rates.lower(self.count)
        self.kept = discounted(self.n, rates.of_pairs)
        if AFTER in found:
            self.whole, self.backoff = np.concatenate([unpacked(x, float).reshape(2, -1) for x in found[AFTER]], axis=1)

    def upper(self) -> np.ndarray:
        """The probability of each distinct pair's second word after its first."""
        previous, word = self.previous[self.first], self.at[self.first]
        return np.where(self.n > 0, self.kept / self.whole[previous], self.backoff[previous] * self.lower[word])


def with_answers(slices: DataFrame, answers: DataFrame, rates: Rates, use: Callable[[Known], pa.Table], schema: str) -> DataFrame:
    """What ``use`` makes of every slice and its answers."""
    def one(left: pa.Table, right: pa.Table) -> pa.Table:
        return use(Known(left.to_pylist()[0], right, rates))
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(one, schema)


def backoffs_of(slices: DataFrame, counts: DataFrame, rates: Rates, parts: int) -> DataFrame:
    """For each slice and word, by what counts of pairs after it are divided, and its backoff weight."""
    def ask(own: Known) -> pa.Table:
        pairs = own.own_pair
        previous, word = own.previous[own.first][pairs], own.at[own.first][pairs]
        sums = [np.bincount(previous, x, len(own.words)) for x in (own.n[pairs], own.kept[pairs], own.lower[word])]
        return question_table(questions(own.row["slice"], AFTER, own.words, sums, parts))

    def weigh(table: pa.Table) -> pa.Table:
        (n, kept, seen), _, at, ends = asked(table, float)
        some = np.maximum(n, 1)
        left = np.maximum(1 - kept / some, 1 / (some + 1))
        scale = kept / some + left
        backoff = np.where(n > 0, left / scale / np.maximum(1 - seen, rates.unknown * rates.unseen), 1.0)
        return answered(table, [(some * scale)[at], backoff[at]], ends)
    return with_answers(slices, counts, rates, ask, QUESTION).groupBy("kind", "part").applyInArrow(weigh, ANSWER)


class Model:
    """A model trained on the texts of ``docs`` that are not held out.

    ``words`` has ``word, count, lower``: how often a word occurs and its
    probability by itself; ``unknown`` is that of each of about ``unseen`` words
    that the training texts lack. ``weights`` has ``previous, backoff``, by which
    ``lower`` is multiplied for a pair never seen, and ``pairs`` has
    ``previous, word, count, upper`` with the probabilities of the others.
    """

    def __init__(self, docs: DataFrame):
        self.slices = sliced(docs)
        tokens = self.slices.agg(F.sum("tokens")).first()[0] or 0
        parts = max(1, math.ceil(tokens / SLICE_TOKENS))
        counts = counts_of(self.slices, parts)
        self.rates = rates_of(counts)
        self.total, self.kinds, self.unseen, self.unknown = self.rates[:4]
        counts = counts.select("slice", "kind", "part", "found")
        self.answers = counts.unionByName(backoffs_of(self.slices, counts, self.rates, parts))

    def _table(self, use: Callable[[Known], list[np.ndarray]], schema: str) -> DataFrame:
        names = [column.split()[0] for column in schema.split(", ")]
        return with_answers(self.slices, self.answers, self.rates, lambda own: pa.table(use(own), names=names), schema)

    @property
    def words(self) -> DataFrame:
        return self._table(lambda own: [x[own.own_word] for x in (own.words.view(np.int64), own.count, own.lower)],
                           "word long, count long, lower double")

    @property
    def weights(self) -> DataFrame:
        return self._table(lambda own: [x[own.own_word] for x in (own.words.view(np.int64), own.backoff)], "previous long, backoff double")

    @property
    def pairs(self) -> DataFrame:
        def use(own: Known) -> list[np.ndarray]:
            words, word = own.words.view(np.int64), own.at[own.first]
            return [x[own.own_pair] for x in (words[own.previous[own.first]], words[word], own.count[word], own.upper())]
        return self._table(use, "previous long, word long, count long, upper double")

    def scores(self) -> DataFrame:
        """``doc_id, text_key, held_out, n_tokens, n_known, train_tokens, base_score, score`` of all texts."""
        total, kinds = self.total, self.kinds

        def use(own: Known) -> list:
            start = np.cumsum(own.size) - own.size
            base = np.log10((own.count + 0.1) / (total + 0.1 * (kinds + 1)))
            known, base, score = (np.add.reduceat(x, start) for x in (
                (own.count > 0).astype(np.int64)[own.at], base[own.at], np.log10(own.upper())[own.pair]))
            return [pa.array(own.row["doc_id"], pa.int64()), pa.array(own.row["text_key"], pa.int64()), pa.array(own.row["held_out"], pa.bool_()),
                    own.size, known, np.full(len(start), total), base, score]
        return self._table(use, "doc_id long, text_key long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")


def trained(texts: DataFrame) -> Model:
    """The model of a table with a column ``text``."""
    return Model(texts.select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("text_key"),
                              F.lit(False).alias("held_out"), "text"))


def text_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, held_out, n_tokens, n_known, train_tokens, base_score, score`` of all texts."""
    docs = with_text_key(docs.select("doc_id", "text"))
    return Model(docs.withColumn("held_out", held_out("doc_id"))).scores()


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every stored document."""
    return text_scores(read(spark, data_dir, "documents")).drop("text_key")
