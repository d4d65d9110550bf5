"""Score texts with a language model trained on the corpus and with a unigram baseline."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from clipyard.llm.arrays import SMALL_BATCH_CONF
from clipyard.llm.context_mixing import (
    TextCostEstimator,
    MixingModel,
    serialize_words,
    train_mixing_model,
    compute_window_costs,
)
from clipyard.llm.frames import stashed_column, stash_columns, restore_columns
from clipyard.llm.text import tokenize_lowercase, encode_utf8
from clipyard.operators.skew import splittable_join
from clipyard.session import temporary_settings
from clipyard.sources.scratch import materialize, materialize_with_metrics

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""

_MAX_COMMON_BYTES = 32
_MAX_BUFFERED_WORDS = 2**18
_TEXT_BATCH_SIZE = 512

_METRICS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "common_logs": pa.float64(),
        "rare": pa.list_(pa.binary()),
        "n_bytes": pa.int64(),
        "bits": pa.float64(),
        "rare_windows": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A context-mixing model, plus the count ``n`` of each training ``token`` for the baseline."""

    mixing: MixingModel
    common: Broadcast
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, max_broadcast_bits: int = 24, max_common_words: int = 2**21
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates; null is treated as empty.

    The vocabulary remains a DataFrame. Only short words with a relative frequency of at least
    ``1 / max_common_words`` are broadcast, so there are at most ``max_common_words`` of them.
    Likewise, ``max_broadcast_bits`` limits the broadcast part of the mixing model, not its size.
    """
    texts = docs.select(encode_utf8(col("text")).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, n bigint")
    with temporary_settings(docs.sparkSession, SMALL_BATCH_CONF):
        vocabulary, stats = materialize_with_metrics(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n")),
            tokens=coalesce(F.sum("n"), lit(0)),
            distinct=count("*"),
        )
        mixing = train_mixing_model(texts, max_broadcast_bits)
    is_common = (col("n") >= stats["tokens"] / max_common_words) & (
        length("token") <= _MAX_COMMON_BYTES
    )
    common = vocabulary.where(is_common).toArrow().to_pydict()
    log_counts = {
        token: math.log10(n + 0.5) for token, n in zip(common["token"], common["n"])
    }
    return LanguageModel(
        mixing=mixing,
        common=docs.sparkSession.sparkContext.broadcast(log_counts),
        rare=vocabulary.where(~is_common),
        n_tokens=stats["tokens"],
        n_distinct=stats["distinct"],
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` column with its language model scores.

    Each text is tokenized into ASCII-lowercased words, followed by one end token.

    - ``score`` is the log10 probability under the mixing model, and ``bits_per_byte`` is the
      length-normalized equivalent.
    - ``base_score`` is the sum over all ``n_tokens`` of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``,
      where c is the token's training count, N the number of training tokens and V the vocabulary
      size. ``n_known`` is the number of tokens with c > 0.

    A null or empty text contains only the end token. Scores depend on the row's full text and on
    no other column, so duplicate rows get the same scores. Only rare words are shuffled, plus rare
    windows if the mixing model is too large to broadcast.
    """
    metrics = stash_columns(
        docs, measures=_compute_partial_metrics(model, encode_utf8(col("text")))
    )
    metrics = metrics.select("*", "measures.*").drop("measures", stashed_column("text"))
    with temporary_settings(docs.sparkSession, SMALL_BATCH_CONF):
        metrics = materialize(
            metrics.withColumn("row_id", monotonically_increasing_id())
        )
    rare_tokens = metrics.select("row_id", explode("rare").alias("token"))
    rare_stats = (
        splittable_join(rare_tokens, model.rare, "token")
        .groupBy("row_id")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 0.5)).alias("rare_logs")
        )
    )
    if model.mixing.table is None:
        metrics = _add_rare_window_costs(metrics, model.mixing)
    log_total = math.log10(model.n_tokens + 0.5 * (model.n_distinct + 1))
    log_sum = col("common_logs") + zeroifnull("rare_logs")
    n_known = col("n_common") + zeroifnull("n_rare")
    n_unknown = col("n_tokens") - n_known
    return restore_columns(
        metrics.join(rare_stats, "row_id", "left"),
        "n_tokens",
        n_known.alias("n_known"),
        (log_sum + n_unknown * math.log10(0.5) - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _add_rare_window_costs(metrics: DataFrame, mixing: MixingModel) -> DataFrame:
    """Add the cost of each row's ``rare_windows`` to its ``bits``."""
    windows = metrics.select("row_id", explode("rare_windows").alias("window"))
    rare_costs = (
        splittable_join(
            windows, materialize(compute_window_costs(windows, mixing)), "window"
        )
        .groupBy("row_id")
        .agg(F.sum("cost").alias("rare_bits"))
    )
    total_bits = col("bits") + zeroifnull("rare_bits")
    return metrics.join(rare_costs, "row_id", "left").withColumn("bits", total_bits)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        counts_batch = pa.record_batch(
            {"token": list(counts), "n": list(counts.values())}
        )
        counts.clear()
        return counts_batch

    for batch in batches:
        for words in tokenize_lowercase(batch["text"]):
            counts.update(words)
            counts[_END_TOKEN] += 1
            if len(counts) >= _MAX_BUFFERED_WORDS:
                yield flush_counts()
    if counts:
        yield flush_counts()


def _compute_partial_metrics(model: LanguageModel, text: Column) -> Column:
    """Compute the text metrics that need no join with the rare word and rare window tables."""
    mixing = model.mixing.for_tasks()
    common = model.common

    def compute_batch_metrics(
        texts: pa.Array, estimator: TextCostEstimator
    ) -> pa.Array:
        rows, serialized_texts = [], []
        for words in tokenize_lowercase(texts):
            serialized_texts.append(serialize_words(words))
            tokens = [*words, _END_TOKEN]
            log_counts = np.fromiter(
                map(common.value.get, tokens, repeat(0.0)), float, len(tokens)
            )
            rare_tokens = list(compress(tokens, (log_counts == 0).tolist()))
            rows.append(
                (
                    len(tokens),
                    len(tokens) - len(rare_tokens),
                    log_counts.sum(),
                    rare_tokens,
                )
            )
        mixing_stats = zip(
            map(len, serialized_texts), *estimator.measure(serialized_texts)
        )
        return pa.array(
            [row + stats for row, stats in zip(rows, mixing_stats)], _METRICS_TYPE
        )

    @arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = TextCostEstimator(mixing)
        for texts in batches:
            for offset in range(0, len(texts), _TEXT_BATCH_SIZE):
                yield compute_batch_metrics(
                    texts[offset : offset + _TEXT_BATCH_SIZE], estimator
                )

    return compute_metrics(text)
