"""Count unigram tokenizer tokens without materializing them.

A unigram tokenizer segments text into the pieces with the highest total score (Kudo, 2018). An
Aho-Corasick automaton finds all matching pieces, ordered by end position. The Viterbi algorithm
then only needs to track the best score and its piece count at each position.
"""

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from clipyard.llm.text import encode_utf8

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

# SentencePiece resets the running score to 0 below this threshold to regain precision.
_SCORE_RESET_THRESHOLD = -100_000.0
_SINGLE_PRECISION_BITS = 24

# Zipf-Mandelbrot rank offset and quantization step. Scores are multiples of a power of two so that
# their sums, and therefore ties, are identical in single and double precision.
_FIRST_RANK = 10
_STEP = 2**-4

_WORD_PATTERN = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64

# A matched piece: (end index, (length, score, is_unknown)).
_Match = tuple[int, tuple[int, float, bool]]


def _to_float32(value: float) -> float:
    return array("f", [value])[0]


class UnigramCounter:
    """Counts the pieces in the best segmentation of normalized text.

    Follows SentencePiece's rules. A single float32 running score is carried through the text, so
    rounding creates and breaks the same ties. Ties go to the path with the longer last piece. An
    out-of-vocabulary character counts as one token per byte with ``byte_fallback``; otherwise,
    consecutive out-of-vocabulary characters count as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        scores = {piece: _to_float32(score) for piece, score in scores.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._worst = _to_float32(min(scores.values()) - _UNKNOWN_PENALTY)
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, every segmentation splits between words.
        self._by_word = _SPACE in scores and all(
            _WORD_PATTERN.fullmatch(piece) for piece in scores
        )
        self._by_word &= max(scores.values()) <= 0
        # Score granularity: every score is a multiple of this power of two.
        self._grain = 1 / max(
            s.as_integer_ratio()[1] for s in (*scores.values(), self._worst)
        )
        self._remembered: dict[float, tuple[dict, dict]] = {}
        self._n_remembered = 0
        # Coarse scores sum without rounding, so a word's count is independent of its position.
        is_coarse = (
            self._grain * 2**_SINGLE_PRECISION_BITS >= -2 * _SCORE_RESET_THRESHOLD
        )
        self._word_counts: dict[str, int] | None = (
            {} if self._by_word and is_coarse else None
        )

    def count(self, text: str) -> int:
        if self._word_counts is None:
            return self._count_with_running_score(text)
        lookup = self._word_counts.get
        return sum(
            [
                lookup(word) or self._count_alone(word)
                for word in _WORD_PATTERN.findall(text)
            ]
        )

    def _count_alone(self, word: str) -> int:
        n_pieces = self._viterbi(word, [-math.inf] * len(word) + [0.0])
        if len(self._word_counts) >= _WORD_CACHE_SIZE:
            self._word_counts.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._word_counts[word] = n_pieces
        return n_pieces

    def _count_with_running_score(self, text: str) -> int:
        total, score = 0, 0.0
        floor, period, caches = self._precision_at(score)
        for word in _WORD_PATTERN.findall(text) if self._by_word else [text]:
            cache = caches[score % period > 0]
            cached = cache.get(word)
            if cached and score + cached[0] > floor:
                score += cached[1]
                total += cached[2]
                continue
            best_scores = array("f", [-math.inf] * len(word) + [score])
            may_reset = score + 2 * len(word) * self._worst < _SCORE_RESET_THRESHOLD
            n_pieces = self._viterbi(word, best_scores, may_reset)
            min_score = min(best_scores)
            end_score = best_scores[len(word) - 1]
            if (
                may_reset
                or min_score <= floor
                or self._n_remembered >= _WORD_CACHE_SIZE
            ):
                floor, period, caches = self._precision_at(end_score)
            elif len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = (min_score - score, end_score - score, n_pieces)
                self._n_remembered += 1
            score, total = end_score, total + n_pieces
        return total

    def _precision_at(self, score: float) -> tuple[float, float, tuple[dict, dict]]:
        """Return the lower bound, rounding period and word caches for the precision at ``score``.

        Between consecutive powers of two, rounding depends only on the running score's least
        significant bit, so a word is cached once per remainder modulo the period. Each entry holds
        the word's minimum intermediate score delta, final score delta and piece count.
        """
        if self._n_remembered >= _WORD_CACHE_SIZE:
            self._remembered, self._n_remembered = {}, 0
        spacing = 2.0 ** (math.frexp(score)[1] - _SINGLE_PRECISION_BITS) if score else 0
        period = 2 * spacing if spacing > self._grain else self._grain
        floor = max(
            -max(spacing, self._grain) * 2**_SINGLE_PRECISION_BITS,
            _SCORE_RESET_THRESHOLD,
        )
        return floor, period, self._remembered.setdefault(period, ({}, {}))

    def _viterbi(
        self, text: str, best_scores: list[float] | array, may_reset: bool = False
    ) -> int:
        """Return the piece count of the best segmentation, filling ``best_scores`` in place.

        Entry i is the score of the best path ending at character i, stored at the container's own
        precision. Entry -1 is the initial score, for the empty path.
        """
        # Matches with the same end index arrive longest first, so the longest wins ties.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unk_piece = (1, self._worst, True)
            unk_matches = (
                (i, unk_piece) for i, c in enumerate(text) if c not in self._characters
            )
            matches = heapq.merge(matches, unk_matches, key=itemgetter(0))
        counts = [0] * len(best_scores)
        last_unknown = None
        for end, (length, score, is_unknown) in (
            _reset_low_scores(matches, best_scores) if may_reset else matches
        ):
            score += best_scores[end - length]
            if score > (previous_best := best_scores[end]):
                best_scores[end] = score
                if best_scores[end] == previous_best:
                    continue
                if not is_unknown:
                    counts[end] = counts[end - length] + 1
                elif self._byte_fallback:
                    counts[end] = counts[end - 1] + len(text[end].encode())
                else:
                    counts[end] = counts[end - 1] + (last_unknown != end - 1)
                    last_unknown = end
        return counts[len(text) - 1]


def _reset_low_scores(
    matches: Iterable[_Match], best_scores: array
) -> Iterator[_Match]:
    """Yield the matches, resetting a finalized position's score to 0 if it is below the threshold.

    For a piece that spans a reset position, the score is rounded before the offset is subtracted.
    """
    prev_end, reset_index, offset = -1, -1, 0.0
    for end, (length, score, is_unknown) in matches:
        if end != prev_end:
            if best_scores[prev_end] < _SCORE_RESET_THRESHOLD:
                reset_index, offset, best_scores[prev_end] = (
                    prev_end,
                    best_scores[prev_end],
                    0.0,
                )
            prev_end = end
        if end - length < reset_index:
            score = (
                _to_float32(best_scores[end - length] + score)
                - offset
                - best_scores[end - length]
            )
        yield end, (length, score, is_unknown)


def piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each piece in a SentencePiece model that can match text.

    BPE models store integer merge ranks instead, so their probabilities are derived from the ranks
    using the Zipf-Mandelbrot law.
    """
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = list(
        enumerate(sorted(scores, key=scores.get, reverse=True), start=_FIRST_RANK)
    )
    total = sum(1 / rank for rank, _ in ranked)
    return {
        piece: -round(math.log(rank * total) / _STEP) * _STEP for rank, piece in ranked
    }


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of unigram pieces in each row's full ``text``.

    ``model_path`` is read on the driver and points to a SentencePiece model, which provides the
    normalization, vocabulary and scores. Counts are exact for a unigram model without user-defined
    symbols. A BPE model is approximated by a unigram tokenizer built from its ``piece_scores``,
    which comes within a few percent of the BPE counts.

    Null or empty text has zero tokens, and BOS/EOS tokens are not counted. Rows are counted
    independently, regardless of their other columns, and no shuffle is needed.
    """
    serialized = Path(model_path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    scores = piece_scores(model)
    byte_fallback = model.is_byte(model.piece_to_id("<0x00>"))

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        ).normalize
        counter = UnigramCounter(scores, byte_fallback)
        for batch in batches:
            texts = (normalize(text.as_py().decode(errors="replace")) for text in batch)
            yield pa.array(map(counter.count, texts), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(encode_utf8(col("text"))))
