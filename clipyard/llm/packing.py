"""Pack documents into training sequences with a fixed mix of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In
each cycle a queue is credited its share of one sequence and takes a turn, sending as many packets
as its credit covers. The remaining credit (the deficit) carries over. The resulting stream is split
into sequences, so all but the last are full.

Tasks do not depend on each other's deficits. After c cycles a queue has sent exactly
``floor(c * quantum)`` packets or is exhausted, so a document's queue offset determines the stream
position of each of its tokens. Computing that position scans every queue, so with many queues the
offset is only used to find the cycle. Each span of cycles is then simulated in one task, starting
from the token count of the preceding spans.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    grouping_id,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from clipyard.llm.arrays import expand_counts
from clipyard.llm.byte_pairs import encode_text
from clipyard.llm.frames import with_exclusive_prefix_sum
from clipyard.operators.numbering import number_groups
from clipyard.operators.skew import find_hot_keys
from clipyard.session import get_shuffle_partitions
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.scratch import materialize

# Pieces store their token ids as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Credit is fixed-point, with this many units per packet. That leaves 46 bits for the token count
# of one queue.
CREDIT_PER_PACKET = 2**16
# Quanta are rounded up, so a queue with a smaller quantum uses finer units to limit the error.
_MIN_QUANTUM = 2**10

# Subranges, as arrays of parent range index, start and length.
_Parts = tuple[np.ndarray, np.ndarray, np.ndarray]
# Document subranges, plus the stream position of each.
_Turns = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_DOCUMENT_BATCH_SIZE = 256
# Approximate limit on the turns in a span of cycles. Each queue can add up to one more.
_TURNS_PER_SPAN = 2**20
_SPAN_PART_SCHEMA = (
    "queue_offset bigint, n bigint, first bigint, size bigint, span bigint"
)
_PIECE_SCHEMA = (
    "doc_tokens bigint, queue_offset bigint, start bigint, length bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule.

    For each queue, ``lengths`` holds the token count, ``packets`` the tokens per packet, ``quanta``
    the credit gained per cycle, and ``prices`` the credit spent per packet.
    """

    lengths: np.ndarray
    packets: np.ndarray
    quanta: np.ndarray
    prices: np.ndarray

    @classmethod
    def weighted(
        cls,
        lengths,
        weights,
        cycle_tokens: int,
        min_turn_tokens: int,
        total_weight: float | None = None,
    ) -> "RoundRobin":
        """Build a schedule that divides each cycle among the queues by weight.

        A packet is one token, or ``min_turn_tokens`` if a queue's share of a cycle is below that.
        For a subset of the queues, pass the weight of all queues as ``total_weight``.
        """
        lengths = np.array(lengths, np.int64)
        shares = (
            cycle_tokens * np.array(weights, float) / (total_weight or sum(weights))
        )
        packets = np.where(shares < min_turn_tokens, min_turn_tokens, 1)
        scale = np.ceil(_MIN_QUANTUM * packets / (CREDIT_PER_PACKET * shares))
        max_scale = np.maximum(2**46 // (lengths + 1), 1)
        prices = CREDIT_PER_PACKET * np.minimum(scale, max_scale).astype(np.int64)
        return cls(
            lengths,
            packets,
            np.ceil(prices * shares / packets).astype(np.int64),
            prices,
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _Parts:
        """Split ranges of the queues' tokens into one subrange per turn."""
        # A queue credited less than a packet per cycle still sends a whole packet in each turn.
        price = self.prices[queues]
        rate_params = np.stack(
            [self.packets[queues], np.maximum(self.quanta[queues], price), price]
        )
        first, last = (
            _get_token_cycle(offset, *rate_params)
            for offset in (starts, starts + lengths - 1)
        )
        range_idx, turn_idx = expand_counts(last - first + 1)
        bounds = (
            _count_sent_tokens(
                first[range_idx] + turn_idx + n, *rate_params[:, range_idx]
            )
            for n in (0, 1)
        )
        return _clip_ranges(range_idx, *bounds, starts, lengths)

    def cycle_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which each queue sends the token at the given offset."""
        return _get_token_cycle(
            offsets, self.packets[queues], self.quanta[queues], self.prices[queues]
        )

    def place_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the stream position of the token at the given offset in each queue."""
        cycles = self.cycle_of(queues, offsets)
        positions = offsets.copy()
        queue_params = zip(self.lengths, self.packets, self.quanta, self.prices)
        for other, (length, *rate_params) in enumerate(queue_params):
            n_cycles = np.minimum(
                cycles + (other < queues),
                _get_token_cycle(length - 1, *rate_params) + 1,
            )
            positions += np.where(
                queues == other,
                0,
                np.minimum(_count_sent_tokens(n_cycles, *rate_params), length),
            )
        return positions


def _count_sent_tokens(n_cycles, packet_size, quantum, price):
    """Return the number of tokens an unbounded queue has sent after ``n_cycles``."""
    return n_cycles * quantum // price * packet_size


def _get_token_cycle(offset, packet_size, quantum, price):
    """Return the zero-based cycle in which a queue sends the token at ``offset``."""
    return ((offset // packet_size + 1) * price - 1) // quantum


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    min_turn_tokens: int = 16,
    end_id: int = 0,
    max_queues: int = 256,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into sequence pieces.

    A piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in that
    document, its ``length`` and ``ids``, and its ``offset`` in the sequence ``sequence_id``.

    ``weights`` gives each source's target share of the tokens, by default its share of the corpus.
    A sequence matches the shares except for the deficits, which are below one token per queue. Only
    a source whose share is below ``min_turn_tokens`` accumulates credit for that many tokens. When
    a queue is exhausted, its share goes to the others. Each source has its own queue. Without
    ``weights``, at most ``max_queues`` are collected to the driver. Beyond that the queues stay in
    a DataFrame, with the same result.

    Every token is in exactly one piece. A null text yields only ``end_id``, and a null source is
    treated like any other. Rows with a null or duplicate id are all packed, and ``queue_offset``
    distinguishes them. Each queue is ordered by a hash, so the output is deterministic, and
    duplicate rows are spread across their queue like any other rows. Other columns are ignored.
    """
    ids, id_dtype = encode_text(col("text"), tokenizer_path, end_id)
    tokenized = materialize(
        docs.select("doc_id", "source", ids.alias("ids")).withColumns(
            {
                "doc_tokens": expr(f"length(ids) DIV {id_dtype.itemsize}"),
                "turn": xxhash64("doc_id", "source", "ids"),
                "row_id": monotonically_increasing_id(),
            }
        )
    )
    sources, lengths, total_tokens = _collect_source_sizes(
        tokenized, weights, max_queues
    )
    if sum(lengths) == total_tokens:
        shares = lengths if weights is None else [weights[source] for source in sources]
        queues = RoundRobin.weighted(lengths, shares, sequence_tokens, min_turn_tokens)
        queue_offsets, get_turns = _assign_queue_offsets(tokenized, sources), partial(
            _compute_turns, queues
        )
    else:
        shares = _ProportionalQueues(total_tokens, sequence_tokens, min_turn_tokens)
        queue_offsets, get_turns = _assign_offsets_and_positions(
            tokenized, shares
        ), partial(_read_precomputed_turns, shares)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield _split_into_pieces(batch, id_dtype, get_turns(batch), sequence_tokens)

    schema = StructType(
        [
            *tokenized.select("doc_id", "source").schema,
            *StructType.fromDDL(_PIECE_SCHEMA),
        ]
    )
    return (
        tokenized.join(queue_offsets, "row_id")
        .drop("row_id", "turn")
        .mapInArrow(split_documents, schema)
    )


def assemble_sequences(pieces: DataFrame, sequence_tokens: int = 1024) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens`` and zero-padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(token_ids, sequence_tokens * TOKEN_ID_DTYPE.itemsize, lit(b"\0")).alias(
            "ids"
        ),
    )


def _collect_source_sizes(
    tokenized: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> tuple[list, list[int], int]:
    """Collect the largest sources, their token counts, and the token count of the corpus."""
    totals = tokenized.rollup("source").agg(
        F.sum("doc_tokens").alias("n"), grouping_id()
    )
    limit = max_queues if weights is None else len(weights) + 1
    sorted_totals = totals.toDF("source", "n", "all").orderBy(
        desc("all"), desc("n"), "source"
    )
    rows = sorted_totals.take(1 + limit)
    sources = [row.source for row in rows[1:]]
    lengths = [row.n for row in rows[1:]]
    if weights is not None and (
        unweighted := [s for s in sources if weights.get(s, 0) <= 0]
    ):
        raise ValueError(
            f"Every source needs a positive weight, and these have none: {unweighted}"
        )
    return sources, lengths, rows[0].n if lengths else 0


def _assign_queue_offsets(tokenized: DataFrame, sources: list) -> DataFrame:
    """Return the ``queue`` and ``queue_offset`` of each ``row_id``, given all sources in order."""
    lookup = (
        StructType()
        .add("queue", "integer")
        .add("name", tokenized.schema["source"].dataType)
    )
    lookup = broadcast(
        create_local_dataframe(tokenized.sparkSession, enumerate(sources), lookup)
    )
    return _with_queue_prefix_sums(tokenized, lookup).select(
        "row_id", "queue", "queue_offset"
    )


def _with_queue_prefix_sums(tokenized: DataFrame, queues: DataFrame) -> DataFrame:
    df = tokenized.select("row_id", "source", "turn", "doc_tokens")
    numbered = number_groups(df, "turn", ["row_id"], find_hot_keys(df, "turn", lit(1)))
    queued = numbered.withColumn("turn", xxhash64("turn", "position"))
    queued = queued.join(queues, col("source").eqNullSafe(col("name")))
    queued = queued.select("row_id", "turn", "doc_tokens", *queues.drop("name").columns)
    return with_exclusive_prefix_sum(
        queued, ["queue", "turn", "row_id"], "queue_offset", "doc_tokens"
    )


@dataclass(frozen=True)
class _ProportionalQueues:
    """Queues weighted by their share of ``total`` tokens, so rates can be computed per queue."""

    total: int
    cycle_tokens: int
    min_turn_tokens: int

    def turns(self, rows: pa.RecordBatch | pa.Table) -> _Turns:
        """Split each row's token range into turns and return them with their cycles.

        A row covers ``size`` tokens starting at offset ``first`` in a queue of ``n`` tokens.
        """
        lengths, starts, sizes = (
            rows[name].to_numpy() for name in ("n", "first", "size")
        )
        schedule_params = self.cycle_tokens, self.min_turn_tokens, self.total
        schedule = RoundRobin.weighted(lengths, lengths, *schedule_params)
        row_idx, offset, length = schedule.turns(np.arange(len(rows)), starts, sizes)
        return row_idx, offset, length, schedule.cycle_of(row_idx, offset)


def _assign_offsets_and_positions(
    tokenized: DataFrame, shares: _ProportionalQueues
) -> DataFrame:
    """Return the ``queue_offset`` and turn stream positions (``places``) of each ``row_id``.

    Supports any number of queues. Shuffles one row per document and span of cycles, and then one
    integer per turn.
    """
    n_cycles = shares.total // shares.cycle_tokens
    max_span_cycles = _TURNS_PER_SPAN * shares.min_turn_tokens // shares.cycle_tokens
    span_cycles = max(
        1,
        min(
            max_span_cycles, n_cycles // get_shuffle_partitions(tokenized.sparkSession)
        ),
    )

    def split_into_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _split_batches(batches):
            doc_idx, offset, length, cycle = shares.turns(docs)
            span = cycle // span_cycles
            starts = np.flatnonzero(
                np.diff(doc_idx, prepend=-1) | np.diff(span, prepend=-1)
            )
            columns = {
                name: docs[name].take(doc_idx[starts]) for name in ("queue_offset", "n")
            }
            columns |= {
                "first": offset[starts],
                "size": np.add.reduceat(length, starts),
            }
            yield pa.record_batch({**columns, "span": span[starts]})

    def simulate_span(parts: pa.Table) -> pa.Table:
        part_idx, _, length, cycle = shares.turns(parts)
        order = np.lexsort((parts["queue_offset"].to_numpy()[part_idx], cycle))
        positions = np.empty_like(length)
        positions[order] = (
            parts["before"][0].as_py() + np.cumsum(length[order]) - length[order]
        )
        list_offsets = np.searchsorted(part_idx, np.arange(len(parts) + 1)).astype(
            np.int32
        )
        positions = pa.ListArray.from_arrays(list_offsets, positions)
        return parts.select(["queue_offset", "span"]).append_column("places", positions)

    totals = tokenized.groupBy(col("source").alias("name")).agg(
        F.sum("doc_tokens").alias("n")
    )
    queues = with_exclusive_prefix_sum(totals, [desc("n"), "name"], "queue_start", "n")
    queue_offsets = materialize(
        _with_queue_prefix_sums(
            tokenized, queues.withColumnRenamed("position", "queue")
        ).selectExpr(
            "row_id",
            "queue_offset",
            "n",
            "queue_offset - queue_start first",
            "doc_tokens size",
        )
    )
    # Each row expands into many turns, so file size is a poor basis for the partition count.
    repartitioned = queue_offsets.repartition(
        get_shuffle_partitions(tokenized.sparkSession), "queue_offset"
    )
    parts = materialize(repartitioned.mapInArrow(split_into_spans, _SPAN_PART_SCHEMA))
    spans = parts.groupBy("span").agg(F.sum("size").alias("size"))
    spans = with_exclusive_prefix_sum(spans, ["span"], "before", "size").select(
        "span", "before"
    )
    sorted_spans = sort_array(collect_list(struct("span", "places")))
    doc_positions = (
        parts.repartition(get_shuffle_partitions(tokenized.sparkSession), "span")
        .join(spans, "span")
        .groupBy("span")
        .applyInArrow(
            simulate_span, "queue_offset bigint, span bigint, places array<bigint>"
        )
        .groupBy("queue_offset")
        .agg(flatten(sorted_spans["places"]).alias("places"))
    )
    return queue_offsets.join(doc_positions, "queue_offset")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            yield batch[start : start + _DOCUMENT_BATCH_SIZE]


def _compute_turns(queues: RoundRobin, docs: pa.RecordBatch) -> _Turns:
    queue = docs["queue"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    doc_starts = (
        docs["queue_offset"].to_numpy()
        - (np.cumsum(queues.lengths) - queues.lengths)[queue]
    )
    doc_idx, offset, length = queues.turns(queue, doc_starts, sizes)
    return (
        doc_idx,
        offset - doc_starts[doc_idx],
        length,
        queues.place_of(queue[doc_idx], offset),
    )


def _read_precomputed_turns(
    shares: _ProportionalQueues, docs: pa.RecordBatch
) -> _Turns:
    doc_idx, offset, length, _ = shares.turns(docs)
    return (
        doc_idx,
        offset - docs["first"].to_numpy()[doc_idx],
        length,
        docs["places"].flatten().to_numpy(),
    )


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, turns: _Turns, sequence_tokens: int
) -> pa.RecordBatch:
    """Split documents at turn and sequence boundaries."""
    doc_idx, start, length, turn_position = turns
    turn_idx, piece_position, length = _split_at_multiples(
        turn_position, length, sequence_tokens
    )
    doc_idx, start = (
        doc_idx[turn_idx],
        piece_position + (start - turn_position)[turn_idx],
    )

    ids = [
        np.frombuffer(raw, id_dtype).astype(TOKEN_ID_DTYPE).tobytes()
        for raw in docs["ids"].to_pylist()
    ]
    byte_ranges = zip(
        doc_idx.tolist(),
        *(
            (bound * TOKEN_ID_DTYPE.itemsize).tolist()
            for bound in (start, start + length)
        ),
    )
    passthrough_cols = ("doc_id", "source", "doc_tokens", "queue_offset")
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_idx) for name in passthrough_cols},
            "start": start,
            "length": length,
            "sequence_id": piece_position // sequence_tokens,
            "offset": piece_position % sequence_tokens,
            "ids": [ids[idx][begin:end] for idx, begin, end in byte_ranges],
        }
    )


def _split_at_multiples(starts: np.ndarray, lengths: np.ndarray, step: int) -> _Parts:
    range_idx, part_idx = expand_counts(
        (starts + lengths - 1) // step - starts // step + 1
    )
    part_starts = (starts[range_idx] // step + part_idx) * step
    return _clip_ranges(range_idx, part_starts, part_starts + step, starts, lengths)


def _clip_ranges(range_idx, part_starts, part_ends, starts, lengths) -> _Parts:
    """Clip each interval ``[part_starts, part_ends)`` to its parent range."""
    part_starts = np.maximum(part_starts, starts[range_idx])
    return (
        range_idx,
        part_starts,
        np.minimum(part_ends, (starts + lengths)[range_idx]) - part_starts,
    )
