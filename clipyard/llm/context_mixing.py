"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted by several predictors, one per context length, which use a hash
table to look up how often a 0 and a 1 followed that context. A mixer computes a weighted sum of
their log-odds, with a gate selecting the weights by bit position and the confidence of the longest
contexts. An adaptive probability map then refines the sum. The mixer and map are trained online,
updating their parameters from the prediction error.

A prediction depends only on a byte and the five preceding bytes, called its *window*. Spark first
counts the windows across the corpus, and training then processes each distinct window once,
weighted by its count. The model is frozen after training, so scores do not depend on how texts
are partitioned across tasks.

The mixer must learn how reliable the counts are on unseen text. Texts are therefore assigned to
folds by content hash, which keeps duplicates in the same fold, and each fold is predicted from the
counts of the other folds. Counts are exact at any scale; a slot stores only the log-odds and
confidence derived from them.

The hash table grows with the corpus and is stored as a DataFrame of blocks. Small tables are
broadcast. For larger tables, windows are sharded and each shard fetches only the slots it needs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from clipyard.llm.arrays import CELL_SCHEMA, to_sparse_cells, hash_to_buckets, sum_cells
from clipyard.llm.text import tokenize_lowercase
from clipyard.operators.sets import union_all
from clipyard.sources.scratch import materialize, materialize_with_metrics

# Context length in bytes for each predictor.
ORDERS = (1, 2, 3, 4, 5)

_END_MARKER = b"\n"
_WINDOW_BITS = 8 * (max(ORDERS) + 1)
_WINDOW_MASK = np.uint64(2**_WINDOW_BITS - 1)

# Per-fold window count columns. A window's bits above _WINDOW_BITS select its lookup table:
# 0 for the counts of all texts, and n for the counts with the n-th fold held out.
_FOLD_COLUMNS = ("n_1", "n_2")

# Per-task memory limits for extracted windows, buffered window counts, and cached costs.
_WINDOW_CHUNK_SIZE = 2**19
_MAX_BUFFERED_WINDOWS = 2**21
_CACHE_BITS = 22

# Address bits per hash table block. Each group builds one block, which for a large corpus can
# receive up to 256 rows per slot.
_BLOCK_BITS = 14
_BLOCK_ROW_BATCH_SIZE = 2**15

# Approximate number of training windows per mixer, and the mini-batch size.
_WINDOWS_PER_SHARD = 2**19
_WINDOWS_PER_STEP = 512
_LEARNING_RATE = 0.03

# A slot stores log-odds quantized at this resolution, above three confidence bits. This covers
# magnitudes up to 64, and the log-odds of two 64-bit counts never exceed 45.
_STEPS_PER_NAT = 64
_N_CONFIDENCE_LEVELS = 6
_N_GATES = 8 * _N_CONFIDENCE_LEVELS**2
_N_WEIGHTS = len(ORDERS) * _N_GATES
# The probability map has a knot at every integer log-odds value up to this magnitude.
_MAP_LOGIT_LIMIT = 12
_N_KNOTS = 2 * _MAP_LOGIT_LIMIT + 2
_N_PARAMETERS = _N_WEIGHTS + 256 * _N_KNOTS

_BIT_POSITIONS = np.arange(8)[:, None]


@dataclass(frozen=True)
class MixingModel:
    """A hash table of bit predictions and the trained mixer parameters.

    ``blocks`` stores the ``2**bits`` slots. Either the full ``table`` or the costs of the
    ``frequent`` windows are broadcast.
    """

    blocks: DataFrame | None
    bits: int
    parameters: np.ndarray
    table: Broadcast | None = None
    frequent: Broadcast | None = None

    def for_tasks(self) -> "MixingModel":
        """Return a serializable copy for use by ``TextCostEstimator`` on executors."""
        return replace(self, blocks=None)


@dataclass(frozen=True)
class _PartialSlotTable:
    """A subset of a ``2**bits``-slot table, with eight slots for each of the sorted ``probes``."""

    bits: int
    probes: np.ndarray
    slots: np.ndarray

    def slots_of(self, windows: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.probes, _compute_probes(windows, self.bits))
        return self.slots[indices].transpose(0, 2, 1).astype(np.intp, order="C")


@dataclass(frozen=True)
class _WindowCostLookup:
    """Precomputed costs in ``bits`` for sorted ``windows``. Missing windows map to NaN."""

    windows: np.ndarray
    bits: np.ndarray

    def costs(self, windows: np.ndarray) -> np.ndarray:
        if not len(self.windows):
            return np.full(len(windows), np.nan, np.float32)
        indices = np.searchsorted(self.windows[:-1], windows)
        return np.where(self.windows[indices] == windows, self.bits[indices], np.nan)


def serialize_words(words: list[bytes]) -> bytes:
    """Build the model input by joining words with single spaces and appending an end marker."""
    return b" ".join(words) + _END_MARKER


def train_mixing_model(texts: DataFrame, max_broadcast_bits: int = 24) -> MixingModel:
    """Train a model on every byte of the binary ``text`` column.

    The hash table has at least 16 two-byte slots per distinct window. Collected and broadcast data
    is capped at the size of ``2**max_broadcast_bits`` slots, which affects only the execution plan.
    Windows are hash-partitioned into shards of bounded size, each shard trains a mixer, and the
    mixer parameters are averaged.
    """
    fold_count_sql = f"sum(if(shiftright(window, {_WINDOW_BITS}) = {{}}, n, 0)) AS {{}}"
    windows, metrics = materialize_with_metrics(
        texts.mapInArrow(_count_windows, "window bigint, n bigint")
        .groupBy(col("window").bitwiseAND(int(_WINDOW_MASK)))
        .agg(*(expr(fold_count_sql.format(*fold)) for fold in enumerate(_FOLD_COLUMNS)))
        .toDF("window", *_FOLD_COLUMNS),
        distinct=count("*"),
    )
    spark = texts.sparkSession
    table_bits = max(_BLOCK_BITS, (16 * metrics["distinct"]).bit_length())
    blocks = materialize(_build_table_blocks(windows, table_bits))
    model = MixingModel(
        blocks.select("block", "slots"),
        table_bits,
        _train_mixer(windows, blocks, table_bits),
    )
    if table_bits <= max_broadcast_bits:
        return replace(model, table=spark.sparkContext.broadcast(_collect_table(model)))
    # A window and its cost use less memory than eight slots.
    frequent_costs = _collect_frequent_costs(windows, model, 2**max_broadcast_bits // 8)
    return replace(model, frequent=spark.sparkContext.broadcast(frequent_costs))


def _train_mixer(windows: DataFrame, blocks: DataFrame, table_bits: int) -> np.ndarray:
    """Fit the mixer parameters by predicting each fold's windows from out-of-fold counts."""

    def train_shard(shard: pa.Table, mixer: Mixer) -> pa.Table:
        shard = shard.sort_by("turn")
        shard_windows = _get_windows(shard)
        weights = shard["n"].to_numpy()
        for start in range(0, len(shard_windows), _WINDOWS_PER_STEP):
            mixer.learn(
                shard_windows[start : start + _WINDOWS_PER_STEP],
                weights[start : start + _WINDOWS_PER_STEP],
            )
        return pa.table(to_sparse_cells(mixer.parameters))

    folds = list(enumerate(_FOLD_COLUMNS, start=1))
    examples = union_all(
        windows.selectExpr(
            f"window + {table_id << _WINDOW_BITS} AS window", f"{name} AS n"
        )
        for table_id, name in folds
    ).filter("n > 0")
    fold_tables = union_all(
        blocks.select(col("block") + (table_id << table_bits - _BLOCK_BITS), name).toDF(
            "block", "slots"
        )
        for table_id, name in folds
    )
    initial_model = MixingModel(fold_tables, table_bits, np.zeros(_N_PARAMETERS))
    n_examples = examples.count()
    shard_parameters = _apply_in_shards(
        examples, n_examples, initial_model, train_shard, CELL_SCHEMA
    )
    return sum_cells(shard_parameters, (_N_PARAMETERS,)) / _n_shards(n_examples)


def compute_window_costs(windows: DataFrame, model: MixingModel) -> DataFrame:
    """Compute the ``cost`` in bits of each distinct ``window``'s last byte, even if unseen."""

    def score_shard(shard: pa.Table, mixer: Mixer) -> pa.Table:
        return pa.table(
            {
                "window": shard["window"],
                "cost": _compute_costs_in_batches(mixer, _get_windows(shard)),
            }
        )

    distinct_windows, metrics = materialize_with_metrics(
        windows.select("window").distinct(), n=count("*")
    )
    return _apply_in_shards(
        distinct_windows, metrics["n"], model, score_shard, "window bigint, cost float"
    )


def _collect_frequent_costs(
    windows: DataFrame, model: MixingModel, limit: int
) -> _WindowCostLookup:
    """Collect the costs of up to ``limit`` of the most frequent windows.

    Counts are bucketed on a log scale, so the collected histogram has at most 1,024 buckets.
    """
    windows = windows.withColumn(
        "grade", floor(16 * log2(sum(map(col, _FOLD_COLUMNS))))
    )
    for bucket, n_windows in sorted(
        windows.groupBy("grade").count().collect(), reverse=True
    ):
        limit -= n_windows
        if limit < 0:
            windows = windows.filter(col("grade") > bucket)
            break
    costs = compute_window_costs(windows, model).toArrow().sort_by("window")
    return _WindowCostLookup(_get_windows(costs), costs["cost"].to_numpy())


def _n_shards(n_windows: int) -> int:
    return max(1, math.ceil(n_windows / _WINDOWS_PER_SHARD))


def _get_windows(rows: pa.Table) -> np.ndarray:
    return rows["window"].to_numpy().view(np.uint64)


def _compute_costs_in_batches(
    scorer: "Mixer | _KnownCosts", windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(windows, len(windows) // (2 * _WINDOWS_PER_STEP) + 1)
    return np.concatenate([scorer.costs(batch) for batch in batches])


def _apply_in_shards(
    windows: DataFrame,
    n_windows: int,
    model: MixingModel,
    shard_fn: Callable[[pa.Table, "Mixer"], pa.Table],
    schema: str,
) -> DataFrame:
    """Shard the windows and call ``shard_fn`` with each shard and a mixer holding its slots.

    Each shard sends a single batched request per block, so frequent contexts are not hot keys.
    """
    table = model.table
    table_bits = model.bits
    parameters = model.parameters
    shards = windows.withColumn("turn", xxhash64("window"))
    shards = shards.withColumn("lane", pmod("turn", lit(_n_shards(n_windows)))).groupBy(
        "lane"
    )
    if table is not None:
        return shards.applyInArrow(
            lambda shard: shard_fn(shard, Mixer(table.value, parameters)), schema
        )

    def get_distinct_probes(shard: pa.Table) -> np.ndarray:
        probes = np.sort(_compute_probes(_get_windows(shard), table_bits), axis=None)
        return probes[np.diff(probes, prepend=-1) > 0]

    def build_requests(shard: pa.Table) -> pa.Table:
        block_ids, local_probes = np.divmod(
            get_distinct_probes(shard), 256 << _BLOCK_BITS
        )
        block_ids, starts = np.unique(block_ids, return_index=True)
        probes = [
            part.tobytes() for part in np.split(local_probes.astype("<u4"), starts[1:])
        ]
        shard_ids = pa.repeat(shard["lane"][0], len(block_ids))
        return pa.table({"asker": shard_ids, "asked": block_ids, "probes": probes})

    def apply_with_partial_table(shard: pa.Table, responses: pa.Table) -> pa.Table:
        slots = np.frombuffer(
            b"".join(responses.sort_by("asked")["slots"].to_pylist()), "<u2"
        )
        return shard_fn(
            shard,
            Mixer(
                _PartialSlotTable(
                    table_bits, get_distinct_probes(shard), slots.reshape(-1, 8)
                ),
                parameters,
            ),
        )

    responses = materialize(
        shards.applyInArrow(build_requests, "asker bigint, asked bigint, probes binary")
        .groupBy("asked")
        .cogroup(model.blocks.groupBy("block"))
        .applyInArrow(_lookup_slots, "asker bigint, asked bigint, slots binary")
    )
    return shards.cogroup(responses.groupBy("asker")).applyInArrow(
        apply_with_partial_table, schema
    )


def _lookup_slots(questions: pa.Table, block: pa.Table) -> pa.Table:
    """Look up the slots that shards requested from a block. A block with no counts has no row."""
    block_bytes = block["slots"][0].as_py() if len(block) else bytes(2 << _BLOCK_BITS)
    requests = questions["probes"].to_pylist()
    base_slots, byte_values = np.divmod(
        np.frombuffer(b"".join(requests), "<u4").astype(np.int64), 256
    )
    slots = (
        np.frombuffer(block_bytes, "<u2")
        .take(base_slots ^ _bit_paths(byte_values)[0])
        .T
    )
    offsets = np.cumsum([0, *map(len, requests)]) // 4
    responses = [slots[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    return questions.drop_columns("probes").append_column(
        "slots", pa.array(responses, pa.binary())
    )


def _iter_window_chunks(
    texts: Iterable[tuple[int, bytes]],
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield every byte's window in bounded-size chunks of ``(text_id, windows)`` pairs."""
    chunk, size = [], 0
    for text_id, text in texts:
        sliding_view = np.ndarray(
            len(text), ">u8", _END_MARKER * 7 + text, strides=(1,)
        )
        for start in range(0, len(text), _WINDOW_CHUNK_SIZE):
            chunk.append(
                (
                    text_id,
                    sliding_view[start : start + _WINDOW_CHUNK_SIZE] & _WINDOW_MASK,
                )
            )
            size += len(chunk[-1][1])
            if size >= _WINDOW_CHUNK_SIZE:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (
        serialize_words(words)
        for batch in batches
        for words in tokenize_lowercase(batch["text"])
    )
    buffered = counts = np.empty(0, np.int64)
    for chunk in _iter_window_chunks(
        (xxhash.xxh3_64_intdigest(text) % len(_FOLD_COLUMNS), text) for text in texts
    ):
        windows = np.concatenate(
            [part | fold << _WINDOW_BITS for fold, part in chunk]
        ).view(np.int64)
        windows, chunk_counts = np.unique(windows, return_counts=True)
        indices = np.searchsorted(buffered, windows)
        is_new = np.append(buffered, -1)[indices] != windows
        counts[indices[~is_new]] += chunk_counts[~is_new]
        buffered = np.insert(buffered, indices[is_new], windows[is_new])
        counts = np.insert(counts, indices[is_new], chunk_counts[is_new])
        if len(buffered) >= _MAX_BUFFERED_WINDOWS:
            yield pa.record_batch({"window": buffered, "n": counts})
            buffered = counts = np.empty(0, np.int64)
    yield pa.record_batch({"window": buffered, "n": counts})


def _compute_base_slots(windows: np.ndarray, table_bits: int) -> np.ndarray:
    """Hash the context of each predictor and window to the base slot for its counts."""
    preceding_bytes = windows >> np.uint64(8)
    contexts = [
        preceding_bytes & np.uint64(256**order - 1) | np.uint64(256**order)
        for order in ORDERS
    ]
    table_ids = windows.view(np.int64) >> _WINDOW_BITS
    return table_ids << table_bits | hash_to_buckets(np.stack(contexts), table_bits)


def _compute_probes(windows: np.ndarray, table_bits: int) -> np.ndarray:
    """Pack the base slot and last byte into a slot lookup key for each predictor and window."""
    return _compute_base_slots(windows, table_bits) << 8 | windows.view(np.int64) & 255


def _bit_paths(byte_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefix (with a leading 1) and bit value for each bit position and byte."""
    return (byte_values + 256) >> (8 - _BIT_POSITIONS), (
        byte_values >> (7 - _BIT_POSITIONS)
    ) & 1


def counts_to_slots(counts: np.ndarray) -> np.ndarray:
    """Encode rows of ``(zeros, ones)`` counts as slots. A row with no observations encodes to 0.

    The confidence level buckets the observation count and distinguishes deterministic contexts.
    """
    slots = np.zeros(len(counts), "<i2")
    observed = np.flatnonzero(counts[:, 0] + counts[:, 1])
    zeros, ones = counts[observed].T
    count_bucket = np.digitize(zeros + ones, (1, 4, 32))
    confidence = count_bucket + 2 * (
        (count_bucket > 1) & (np.minimum(zeros, ones) == 0)
    )
    slots[observed] = (
        8 * np.rint(_STEPS_PER_NAT * np.log((ones + 0.4) / (zeros + 0.4))) + confidence
    )
    return slots.view("<u2")


def _build_table_block(block: pa.Table) -> pa.Table:
    """Build a block's ``slots`` from all counts, and each fold's column from out-of-fold counts."""
    block_size = 2**_BLOCK_BITS
    counts = np.zeros((len(_FOLD_COLUMNS), 2 * block_size))
    for batch in block.to_batches(_BLOCK_ROW_BATCH_SIZE):
        prefixes, bit_values = _bit_paths(batch["byte"].to_numpy())
        indices = (
            2 * ((batch["home"].to_numpy() % block_size) ^ prefixes) + bit_values
        ).ravel()
        for fold_counts, name in zip(counts, _FOLD_COLUMNS):
            fold_counts += np.bincount(
                indices, np.tile(batch[name].to_numpy(), 8), len(fold_counts)
            )
    total = counts.sum(axis=0)
    tables = [
        [counts_to_slots(table_counts.reshape(block_size, 2)).tobytes()]
        for table_counts in (total, *total - counts)
    ]
    return pa.table([block["block"][:1], *tables], ["block", "slots", *_FOLD_COLUMNS])


def _build_table_blocks(windows: DataFrame, table_bits: int) -> DataFrame:
    """Build the hash tables of ``2**table_bits`` slots, aggregating each block in a single task."""

    def explode_by_predictor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_windows = batch["window"].to_numpy()
            counts = {name: batch[name] for name in _FOLD_COLUMNS}
            for base_slots in _compute_base_slots(
                batch_windows.view(np.uint64), table_bits
            ):
                yield pa.record_batch(
                    {"home": base_slots, "byte": batch_windows & 255, **counts}
                )

    def build_fold_schema(data_type: str) -> str:
        return ", ".join(f"{name} {data_type}" for name in _FOLD_COLUMNS)

    return (
        windows.mapInArrow(
            explode_by_predictor,
            f"home bigint, byte bigint, {build_fold_schema('bigint')}",
        )
        .groupBy("home", "byte")
        .agg(*(F.sum(name).alias(name) for name in _FOLD_COLUMNS))
        .withColumn("block", shiftright("home", _BLOCK_BITS))
        .groupBy("block")
        .applyInArrow(
            _build_table_block,
            f"block bigint, slots binary, {build_fold_schema('binary')}",
        )
    )


def _collect_table(model: MixingModel) -> np.ndarray:
    table = np.zeros((2 ** (model.bits - _BLOCK_BITS), 2**_BLOCK_BITS), "<u2")
    for block_id, slots in model.blocks.collect():
        table[block_id] = np.frombuffer(slots, "<u2")
    return table.ravel()


class Mixer:
    """Vectorized scoring and training on arrays indexed by predictor, bit position and window."""

    def __init__(self, table: np.ndarray | _PartialSlotTable, parameters: np.ndarray):
        self.table = table
        self.parameters = parameters.astype(np.float32)
        self._squared_gradients = np.ones(_N_PARAMETERS)
        quantized_log_odds, confidence = np.divmod(
            np.arange(2**16, dtype=np.uint16).view(np.int16), 8
        )
        self._log_odds = (quantized_log_odds / _STEPS_PER_NAT).astype(np.float32)
        self._certainty = confidence.astype(np.intp)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each window."""
        prefixes, bit_values, slots = self._look_up(windows)
        log_odds, _ = self._predict(prefixes, slots)
        error_log_odds = np.where(bit_values, -log_odds, log_odds)
        nats = np.maximum(error_log_odds, 0) + np.log1p(np.exp(-np.abs(error_log_odds)))
        return nats.sum(axis=0) / np.float32(math.log(2))

    def learn(self, windows: np.ndarray, weights: np.ndarray) -> None:
        """Run one AdaGrad step on a weighted mini-batch of training windows."""
        prefixes, bit_values, slots = self._look_up(windows)
        log_odds, gradient_terms = self._predict(prefixes, slots)
        error = (bit_values - (1 + np.tanh(log_odds / 2)) / 2) * weights
        gradient = sum(
            np.bincount(index.ravel(), (error * factor).ravel(), _N_PARAMETERS)
            for index, factor in gradient_terms
        )
        self._squared_gradients += np.square(gradient)
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _look_up(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefixes, bit_values = _bit_paths(windows.view(np.int64) & 255)
        if isinstance(self.table, _PartialSlotTable):
            return prefixes, bit_values, self.table.slots_of(windows)
        base_slots = _compute_base_slots(windows, len(self.table).bit_length() - 1)
        return (
            prefixes,
            bit_values,
            self.table.take(base_slots[:, None, :] ^ prefixes).astype(np.intp),
        )

    def _predict(
        self, prefixes: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return the log-odds of a 1 bit, and the indices and factors of the parameters used."""
        inputs = self._log_odds.take(slots)
        longest_confidence = self._certainty.take(slots[-1])
        second_confidence = self._certainty.take(slots[-2])
        gate = (
            _BIT_POSITIONS * _N_CONFIDENCE_LEVELS + longest_confidence
        ) * _N_CONFIDENCE_LEVELS + second_confidence
        weight_index = gate + _N_GATES * np.arange(len(ORDERS))[:, None, None]
        mixed = ((self.parameters.take(weight_index) + 1 / len(ORDERS)) * inputs).sum(
            axis=0
        )

        map_position = (
            np.clip(mixed, -_MAP_LOGIT_LIMIT, _MAP_LOGIT_LIMIT) + _MAP_LOGIT_LIMIT
        )
        upper_weight = map_position - np.floor(map_position)
        knot_index = _N_WEIGHTS + prefixes * _N_KNOTS + map_position.astype(np.intp)
        knots = [(knot_index, 1 - upper_weight), (knot_index + 1, upper_weight)]
        refined = mixed + sum(
            self.parameters.take(index) * weight for index, weight in knots
        )
        return refined, [(weight_index, inputs), *knots]


class TextCostEstimator:
    """Compute text encoding costs within a task, using a bounded cache of window costs."""

    def __init__(self, model: MixingModel):
        if model.table is None:
            self._source = model.frequent.value
        else:
            self._source = Mixer(model.table.value, model.parameters)
        self._windows = np.full(2**_CACHE_BITS, ~np.uint64(0))
        self._costs = np.zeros(2**_CACHE_BITS, np.float32)

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Return each serialized text's cost in bits. Raise if the broadcast data is insufficient."""
        totals, unscored = self.measure(texts)
        if any(map(len, unscored)):
            raise ValueError(
                "Some windows need the model's blocks; use measure and window_costs"
            )
        return totals

    def measure(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's known cost in bits and the windows left for ``compute_window_costs``."""
        totals = np.zeros(len(texts))
        unscored = [[np.empty(0, np.int64)] for _ in texts]
        for chunk in _iter_window_chunks(enumerate(texts)):
            text_ids, parts = zip(*chunk)
            starts = np.cumsum([0, *map(len, parts[:-1])])
            windows = np.concatenate(parts)
            costs = self._costs_of(windows).astype(np.float64)
            if len(missing_indices := np.flatnonzero(np.isnan(costs))):
                costs[missing_indices] = 0
                unscored_parts = np.split(
                    windows[missing_indices].view(np.int64),
                    missing_indices.searchsorted(starts[1:]),
                )
                for text_id, part in zip(text_ids, unscored_parts):
                    unscored[text_id].append(part)
            np.add.at(totals, list(text_ids), np.add.reduceat(costs, starts))
        return totals, list(map(np.concatenate, unscored))

    def _costs_of(self, windows: np.ndarray) -> np.ndarray:
        buckets = hash_to_buckets(windows, _CACHE_BITS)
        costs = self._costs.take(buckets)
        is_cache_miss = self._windows.take(buckets) != windows
        new_windows, inverse = np.unique(windows[is_cache_miss], return_inverse=True)
        new_costs = _compute_costs_in_batches(self._source, new_windows)
        costs[is_cache_miss] = new_costs[inverse]
        buckets = hash_to_buckets(new_windows, _CACHE_BITS)
        self._windows[buckets], self._costs[buckets] = new_windows, new_costs
        return costs
