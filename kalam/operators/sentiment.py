"""Sentiment model: tokenise, pad, score, label; vocabulary fitting and training.

Scoring is a chain of built-in expressions and joins (no Python per row):

1. ``encode``: lower-case, filter punctuation, split, and look every word up
   in the fitted vocabulary with a hash join. The vocabulary is broadcast when
   its size is within ``MAX_LOOKUP_ENTRIES`` (checked), else shuffled. Words
   are regrouped per comment key; when the comments are already partitioned
   by that key (as the latest-version view is), the regroup adds no shuffle.
2. ``pad``: exactly ``maxlen`` ids, zeros in front, long inputs keep their
   last ids.
3. ``predict``: a linear model, the per-class bias plus the sum of each
   token's class weights. Up to ``MAX_LOOKUP_ENTRIES`` the weights become dense
   arrays indexed by token id, so each lookup is O(1); beyond, they are joined.
4. ``label``: the class with the highest score, the earlier class on a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.functions.text import tokenize
from kalam.operators.sequence import global_rank
from kalam.schema import LABELS

# Largest vocabulary broadcast for lookups, and largest token id held in the
# dense weight arrays.
MAX_LOOKUP_ENTRIES = 2_000_000


def _vocab(vocabulary: DataFrame, num_words: int | None) -> DataFrame:
    vocab = vocabulary.select("word", "token_id")
    if num_words is not None:
        vocab = vocab.where(F.col("token_id") < num_words)
    return vocab


def _fits(df: DataFrame) -> bool:
    return df.limit(MAX_LOOKUP_ENTRIES + 1).count() <= MAX_LOOKUP_ENTRIES


def encode_tokens(comments: DataFrame, vocabulary: DataFrame, text_col: str = "user_comment",
                  key: str = "id", num_words: int | None = None,
                  vocab_fits: bool | None = None) -> DataFrame:
    """Add ``token_ids`` (word ids in text order, unknown words dropped).

    ``comments`` must be unique on ``key``. Empty or null texts get [].
    """
    vocab = _vocab(vocabulary, num_words)
    if vocab_fits if vocab_fits is not None else _fits(vocab):
        vocab = F.broadcast(vocab)
    carried = [c for c in comments.columns if c != key]
    words = comments.select("*", F.posexplode_outer(tokenize(F.col(text_col))).alias("_pos", "_word"))
    # A comment's other columns travel with its first word, so it is read once.
    first = F.coalesce("_pos", F.lit(0)) == 0
    words = words.select(key, "_pos", "_word", *[F.when(first, F.col(c)).alias(c) for c in carried])
    matched = words.join(vocab.withColumnRenamed("word", "_word").withColumnRenamed("token_id", "_token"), "_word", "left")
    ids = (matched.groupBy(key)
           .agg(F.array_sort(F.collect_list(
               F.when(F.col("_token").isNotNull(), F.struct("_pos", "_token")))).alias("_t"),
                *[F.first(c, ignorenulls=True).alias(c) for c in carried]))
    return ids.select(key, *carried, F.transform("_t", lambda s: s["_token"]).alias("token_ids"))


def pad_ids(ids: Column, maxlen: int = 100) -> Column:
    """Exactly ``maxlen`` ids: zeros in front, or the last ``maxlen`` ids."""
    padded = F.concat(F.array_repeat(F.lit(0), maxlen),
                      F.coalesce(ids, F.array().cast("array<int>")))
    return F.slice(padded, -maxlen, maxlen)


def _long_array(values: list[int]) -> Column:
    return F.expr("array(" + ", ".join(f"{int(v)}L" for v in values) + ")")


def weight_arrays(weights: DataFrame) -> tuple[list[int], list[Column]] | None:
    """Bias (token 0) and one dense ``array<bigint>`` of weights per class.

    Element ``i`` (0-based) holds the weight of token id ``i``; ids missing
    from the table weigh 0. The largest id is checked before collecting: None if
    the arrays would be too large.
    """
    top = weights.agg(F.max("token_id")).first()[0]
    if top is not None and top >= MAX_LOOKUP_ENTRIES:
        return None
    size = (top or 0) + 1
    dense = {c: [0] * size for c in LABELS}
    for r in weights.where(F.col("token_id") >= 0).collect():
        for c in LABELS:
            dense[c][r.token_id] = int(r[f"w_{c}"] or 0)
    bias = [dense[c][0] for c in LABELS]
    return bias, [_long_array(dense[c]) for c in LABELS]


def linear_scores(padded: Column, bias: list[int], arrays: list[Column]) -> Column:
    """[negative, neutral, positive] scores: bias plus summed token weights.

    Positions holding 0 are padding; ids outside the weight table add 0.
    """
    zero = F.lit(0).cast("bigint")

    def add_weight(weights: Column):
        return lambda acc, t: acc + F.when(
            t > 0, F.coalesce(F.try_element_at(weights, t + 1), zero)).otherwise(zero)

    return F.array(*[F.aggregate(padded, F.lit(b).cast("bigint"), add_weight(w))
                     for b, w in zip(bias, arrays)])


def joined_scores(encoded: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Add ``scores`` as ``linear_scores`` gives them, by a join with weights of any number."""
    ids = encoded.select(key, F.explode("padded").alias("token_id")).where(F.col("token_id") > 0)
    names = [f"w_{c}" for c in LABELS]
    sums = ids.join(weights, "token_id").groupBy(key).agg(F.array(*[F.coalesce(F.sum(n), F.lit(0)) for n in names]).alias("_sums"))
    bias = weights.where("token_id = 0").agg(F.array(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint") for n in names]).alias("_bias"))
    none = F.array_repeat(F.lit(0).cast("bigint"), len(LABELS))
    return (encoded.join(sums, key, "left").crossJoin(F.broadcast(bias))
            .withColumn("scores", F.zip_with("_bias", F.coalesce("_sums", none), lambda a, b: a + b)).drop("_sums", "_bias"))


def argmax_label(scores: Column) -> Column:
    """Label of the highest score; the earliest class wins a tie."""
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]),
                        F.array_position(scores, F.array_max(scores)).cast("int"))


class LinearSentimentModel:
    """Tokenizer vocabulary plus a linear weight table, loaded once.

    The weight arrays are built on construction and reused for every
    DataFrame the model scores; weights too many for that are joined.
    """

    def __init__(self, vocabulary: DataFrame, weights: DataFrame, maxlen: int = 100,
                 num_words: int | None = None):
        self.vocabulary = vocabulary
        self.maxlen = maxlen
        self.num_words = num_words
        self.weights = weights
        self.dense = weight_arrays(weights)
        self.vocab_fits = _fits(_vocab(vocabulary, num_words))

    def encoded(self, df: DataFrame, text_col: str = "user_comment", key: str = "id") -> DataFrame:
        return encode_tokens(df, self.vocabulary, text_col, key, self.num_words, self.vocab_fits)

    def scored(self, df: DataFrame, text_col: str = "user_comment", key: str = "id") -> DataFrame:
        """Add ``token_ids``, ``padded``, ``scores`` and ``model_sentiment``."""
        enc = self.encoded(df, text_col, key).withColumn("padded", pad_ids(F.col("token_ids"), self.maxlen))
        if self.dense:
            enc = enc.withColumn("scores", linear_scores(F.col("padded"), *self.dense))
        else:
            enc = joined_scores(enc, self.weights, key)
        return enc.withColumn("model_sentiment", argmax_label(F.col("scores")))


# --- fitting -----------------------------------------------------------------

def build_vocabulary(spark: SparkSession, texts: DataFrame, text_col: str = "text",
                     order_col: str = "sample_id") -> DataFrame:
    """Word ids by falling frequency, ties to the earliest first occurrence.

    Counting is one partial aggregate per word; numbering the distinct words
    is a distributed global rank, so a very large vocabulary never meets a
    single task.
    """
    words = texts.select(F.col(order_col).alias("_row"),
                         F.posexplode(tokenize(F.col(text_col))).alias("_pos", "word"))
    counts = (words.groupBy("word")
              .agg(F.count(F.lit(1)).alias("word_count"),
                   F.min(F.struct("_row", "_pos")).alias("_first")))
    ranked = global_rank(spark, counts, [F.col("word_count").desc(), F.col("_first").asc()],
                         name="token_id")
    return ranked.select("word", "token_id", "word_count")


def exact_labels(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isin(*LABELS))


def word_counts(train: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """A naive Bayes classifier as a table: how often each word occurs under each label.

    ``train`` holds only exact labels. All words count. The row of the empty word,
    which no text has, holds the number of texts per label.
    """
    words = F.concat(F.array(F.lit("")), tokenize(F.col(text_col)))
    return (train.select(F.col(label_col).alias("_label"), F.explode(words).alias("word"))
            .groupBy("word").agg(*[F.count_if(F.col("_label") == x).alias(x) for x in LABELS]))


def predict_labels(counts: DataFrame, df: DataFrame, text_col: str = "text",
                   key: str = "sample_id", smoothing: float = 1.0) -> DataFrame:
    """Add ``predicted`` (a label name) to the rows of ``df``, unique on ``key``.

    The words of the texts are joined with the stored counts, so a vocabulary of any
    size can be used. Words never seen in training say nothing.
    """
    real = F.col("word") != ""
    sizes = counts.agg(F.count_if(real).alias("_kinds"), *[
        F.sum(F.when(real, F.col(x))).alias(f"_words_{x}") for x in LABELS], *[
        F.max(F.when(~real, F.col(x))).alias(f"_texts_{x}") for x in LABELS])
    words = df.select(key, F.explode(tokenize(F.col(text_col))).alias("word"))
    known = words.join(counts, "word").crossJoin(F.broadcast(sizes))
    sums = known.groupBy(key).agg(*[
        F.sum(F.ln((F.col(x) + smoothing) / (F.coalesce(f"_words_{x}", F.lit(0)) + smoothing * F.col("_kinds")))).alias(f"_sum_{x}")
        for x in LABELS])
    # A label without texts can't be chosen.
    scores = F.array(*[F.coalesce(F.ln(f"_texts_{x}"), F.lit(float("-inf"))) + F.coalesce(f"_sum_{x}", F.lit(0.0)) for x in LABELS])
    return (df.join(sums, key, "left").crossJoin(F.broadcast(sizes))
            .select(*df.columns, argmax_label(scores).alias("predicted")))


def class_metrics(predictions: DataFrame, label_col: str = "label",
                  predicted_col: str = "predicted") -> DataFrame:
    """Per label: support, predicted, correct, precision, recall (one scan)."""
    counts = predictions.agg(*[
        F.struct(F.lit(lbl).alias("label"),
                 F.count_if(F.col(label_col) == lbl).alias("support"),
                 F.count_if(F.col(predicted_col) == lbl).alias("predicted"),
                 F.count_if((F.col(label_col) == lbl) & (F.col(predicted_col) == lbl))
                 .alias("correct")).alias(lbl)
        for lbl in LABELS])
    rows = counts.select(F.explode(F.array(*[F.col(lbl) for lbl in LABELS])).alias("m"))
    return rows.select("m.label", "m.support", "m.predicted", "m.correct",
                       F.try_divide(F.col("m.correct").cast("double"), F.col("m.predicted"))
                       .alias("precision"),
                       F.try_divide(F.col("m.correct").cast("double"), F.col("m.support"))
                       .alias("recall"))


def held_out(key: str = "sample_id", folds: int = 5) -> Column:
    """Rows set aside for testing: the key divisible by ``folds``."""
    return (F.col(key) % folds) == 0
