"""BPE encoding and decoding with forced boundaries.

Byte pair encoding joins neighbours inside a word. Two neighbouring bytes that
occur together in no vocabulary token can never end up in one token, so a word
may be cut between them for certain. The fragments are encoded independently
and their ids concatenated; the result is that of the whole word. Fragments are
short and recur far more often than words, so most come from a lookup.

The tokenizer file is read once where the job starts and handed to the tasks; it
is a few megabytes whatever the corpus. Its normalizer and pre-tokenizer split
a text exactly as the tokenizers library does.

Nulls and odd rows: a null or empty text has no tokens and decodes to an empty
text. Special tokens written out in a text are encoded as such.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from kalam.llm.spans import find_words, span_hashes, text_slices
from kalam.llm.tables import read

TOKENIZER_FILE = "word_bpe_49k.json"
WORDS_KEPT = 250_000
RESULT = "n_tokens long, ids binary, decoded string"


class FragmentEncoder:
    """Encodes words by cutting them at byte pairs that no token contains."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        # Only a word's last fragment bears the mark of the word's end.
        self.last = BPE(self.ids, merges, end_of_word_suffix=self.suffix or None)
        self.inner = BPE(self.ids, merges)
        self.inside = {token[i:i + 2] for token in self.ids
                       for token in [token.removesuffix(self.suffix)] for i in range(len(token) - 1)}
        self.special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.special_in = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                     if self.special else r"((?!))")
        self.names = {number: token for token, number in (self.ids | self.special).items()}
        # The letter that the pre-tokenizer writes for every byte: itself where
        # it is printable, else the next one beyond the bytes.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        self.letters = {byte: chr(256 + i) for i, byte in enumerate(others)}
        self.pattern = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.piece = lru_cache(100_000)(self._piece)

    def _piece(self, text: str) -> tuple[int, ...]:
        """The ids of one word of the pre-tokenizer, fragment by fragment."""
        if self.inside.issuperset(map(add, text, text[1:])):
            return tuple(token.id for token in self.last.tokenize(text))
        out: list[int] = []
        begin = 0
        for cut in range(1, len(text)):
            if text[cut - 1:cut + 1] not in self.inside:
                out += [token.id for token in self.inner.tokenize(text[begin:cut])]
                begin = cut
        return tuple(out + [token.id for token in self.last.tokenize(text[begin:])])

    def words(self, texts: list[str]) -> list[bytes]:
        """The ids of runs of characters without white space, as 32-bit integers."""
        return [array("I", chain.from_iterable(map(self.piece, self.pieces(text)))).tobytes()
                if "<" not in text else self.marked(text) for text in texts]

    def pieces(self, text: str) -> list[str]:
        """The words of the pre-tokenizer, with a letter for every byte."""
        if text.isascii() and text.isprintable():
            return [text.lower()] if text.isalpha() else self.pattern.findall(text.lower())
        if max(text) < "\u0250" and "İ" not in text:
            # Latin letters need no normalizing but lower case.
            return [piece.encode().decode("latin-1").translate(self.letters) for piece in self.pattern.findall(text.lower())]
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def marked(self, text: str) -> bytes:
        """As ``words`` for a run that may hold special tokens."""
        out = array("I")
        for part in filter(None, self.special_in.split(text)):
            out.extend([self.special[part]] if part in self.special else
                       chain.from_iterable(map(self.piece, self.pieces(part))))
        return out.tobytes()

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(1)
def _encoder(definition: str) -> tuple[FragmentEncoder, dict[bytes, bytes]]:
    return FragmentEncoder(definition), {}


def encode_texts(column: pa.Array, definition: str) -> pa.Array:
    """Ids (as little-endian 32-bit integers) and decoded text for every text."""
    encoder, known = _encoder(definition)
    counts, ids, decoded = [], [], []
    for _, data, text in text_slices(column):
        words = find_words(data, text)
        _, first, kind = np.unique(span_hashes(data, words.start, words.end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        if len(known) > WORDS_KEPT:
            known.clear()
        found = [raw[start:end] for start, end in zip(words.start[first].tolist(), words.end[first].tolist())]
        new = [word for word in found if word not in known]
        known.update(zip(new, encoder.words([word.decode() for word in new])))
        each = [known[word] for word in found]
        size = np.array([len(x) // 4 for x in each], np.int64)
        begin = np.cumsum(size) - size
        length = size[kind]
        stop = np.concatenate(([0], np.cumsum(length)))
        place = np.arange(stop[-1]) + np.repeat(begin[kind] - stop[:-1], length)
        out = np.frombuffer(b"".join(each), "<u4")[place]
        for low, high in zip(stop[words.first[:-1]].tolist(), stop[words.first[1:]].tolist()):
            counts.append(high - low)
            ids.append(out[low:high].tobytes())
            decoded.append(encoder.decode(out[low:high].tolist()))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array(decoded, pa.string())], names=["n_tokens", "ids", "decoded"])


def tokenizer_definition(spark: SparkSession, folder: str | None = None) -> str:
    """The tokenizer's JSON file as text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``tokens`` with ``n_tokens``, ``ids`` and ``decoded``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf(f"struct<{RESULT}>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, shared.value)

    return docs.withColumn("tokens", encode("text"))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and decoded text."""
    return encoded(docs.select("doc_id", "text"), definition).select(
        "doc_id", "tokens.n_tokens", F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every stored document."""
    return token_digests(read(spark, data_dir, "documents"), tokenizer_definition(spark))
