"""Language identification that combines a document's text with metadata about its source.

By Bayes' rule, ``P(language | row)`` is proportional to the product of

- the likelihood of the text under a byte trigram model;
- the likelihood of the language declared in the markup, estimated from how often it is correct;
- the host prior, estimated from the host's other documents with hierarchical smoothing: host
  towards domain, domain towards top-level domain (TLD), and TLD towards the whole dataset.

The text likelihood dominates for long texts. The other signals resolve short and ambiguous ones.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from clipyard.llm.arrays import (
    matrix_to_list_array,
    hash_to_buckets,
    aggregate_to_array,
)
from clipyard.llm.frames import bind, stashed_column, stash_columns, restore_columns
from clipyard.llm.text import encode_utf8
from clipyard.operators.skew import splittable_join
from clipyard.sources.scratch import materialize

# ISO 639 code for text that matches none of the model's languages.
UNDETERMINED = "und"

# Country-code TLDs associated with a single language.
SUFFIX_LANGUAGES = {
    "en": ("au", "ie", "nz", "uk", "us"),
    "de": ("at", "de"),
    "fr": ("fr",),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "it": ("it",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
}

# Prior odds, which observed data can outweigh: how much more likely a language is under its own
# country's TLD, and how much more likely a page is to declare its true language than a given other.
_SUFFIX_ODDS = 20.0
_DECLARED_ODDS = 20.0

_BUCKET_BITS = 16
_TRIGRAM_BATCH_SIZE = 2**16

# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()

_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# The registered domain: the last two labels of a host, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities by language and hashed trigram. The last language is ``UNDETERMINED``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def declared_language(html: Column) -> Column:
    """Return the language code from a page's ``lang`` attribute or content-language tag, or null."""
    codes = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return lower(coalesce(*codes))


def train_trigram_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> TrigramModel:
    """Train a trigram model on the full ``text`` of every row with a ``lang`` label.

    The model has a fixed size per language. More than ``max_languages`` labels raise ``ValueError``.
    ``UNDETERMINED`` has a uniform distribution, so it scores highest when no known language fits.
    """
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    labels = labelled_df.select("lang").distinct().limit(max_languages + 1).collect()
    if len(labels) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    languages = (*sorted(label for (label,) in labels), UNDETERMINED)

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for label, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for buckets in _iter_trigram_hashes(text.as_py()):
                np.add.at(counts[languages.index(label)], buckets, 1.0)

    texts_df = labelled_df.select("lang", encode_utf8(col("text")).alias("text"))
    counts = (
        aggregate_to_array(texts_df, (len(languages), 2**_BUCKET_BITS), update_counts)
        + 0.01
    )
    probs = counts / counts.sum(axis=1, keepdims=True)
    # Use a floor independent of corpus size, so a few unseen words cannot rule out a language.
    probs = 0.99 * probs + 0.01 / 2**_BUCKET_BITS
    return TrigramModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    rows: DataFrame,
    model: TrigramModel,
    host: Column,
    declared: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 10.0,
    keep_text: bool = True,
) -> DataFrame:
    """Add the most likely ``language`` of each ``text``, its ``confidence`` and a ``kept`` flag.

    ``host`` is a host name or any other source identifier, and ``declared`` is a language code.
    Each level of the prior takes ``smoothing`` pseudocounts from its parent level. ``kept`` is true
    if the text has letters and is in an ``accepted`` language (by default, any known to the model)
    with at least ``min_confidence``.

    Text that is null or has no letters is classified from the other signals alone, with ``kept``
    false. Rows with a null host share one prior, and a null declaration is ignored. Duplicate rows
    all contribute to the priors and get the same result. Ties go to the language that sorts first.

    The text scores (``vote``) are used twice, for the priors and for the predictions. If
    ``keep_text`` is false, ``text`` is dropped and the scores are materialized with the other
    columns, so each text is read once. Otherwise they are recomputed to avoid writing a copy of
    the corpus.
    """
    languages = model.languages
    codes = array(*map(lit, languages))
    declared = lit(None).cast("string") if declared is None else declared
    evidence_df = stash_columns(
        rows,
        vote=_text_posterior(model, encode_utf8(col("text"))),
        host=coalesce(host, lit("")),
        # An unknown code has position 0, which wraps around to UNDETERMINED.
        declared=pmod(array_position(codes, declared) - 1, lit(len(languages))),
    )
    if not keep_text:
        evidence_df = materialize(evidence_df.drop(stashed_column("text")))
    vote_sum = array(*(F.sum(col("vote")[i]) for i in range(len(languages)))).alias(
        "vote"
    )
    votes_df = materialize(evidence_df.groupBy("host", "declared").agg(vote_sum))
    votes_by_declared = dict(votes_df.groupBy("declared").agg(vote_sum).collect())
    global_counts = sum(
        map(np.array, votes_by_declared.values()), np.ones(len(languages))
    )
    host_priors_df = _compute_host_priors(
        votes_df, vote_sum, languages, global_counts, smoothing
    )

    has_letters = array_max("vote") > 0
    uniform = array_repeat(lit(1.0), len(languages))
    text_likelihood = when(has_letters, col("vote")).otherwise(uniform)
    likelihoods = _declaration_likelihoods(votes_by_declared, len(languages), smoothing)
    markup_likelihood = coalesce(
        get(array(*map(lit, likelihoods)), "declared"), uniform
    )
    leave_one_out_counts = zip_with(
        "host_vote", "vote", lambda total, x: greatest(total - x, lit(0))
    )
    prior = _smooth_counts(leave_one_out_counts, col("domain_prior"), smoothing)
    posterior_df = splittable_join(
        evidence_df, host_priors_df, "host", "left"
    ).withColumn(
        "posterior",
        _normalize(
            _multiply_elementwise(
                _multiply_elementwise(text_likelihood, markup_likelihood), prior
            )
        ),
    )

    confidence = array_max("posterior")
    language = codes[array_position("posterior", confidence) - 1]
    is_accepted = language.isin(list(languages[:-1] if accepted is None else accepted))
    return restore_columns(
        posterior_df,
        language.alias("language"),
        confidence.alias("confidence"),
        (has_letters & is_accepted & (confidence >= min_confidence)).alias("kept"),
    )


def _iter_trigram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashed trigrams of the normalized text in bounded batches."""
    letters = b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
    byte_windows = np.ndarray(
        len(letters), "<u4", b" " + letters + b"   ", strides=(1,)
    )
    for start in range(0, len(letters), _TRIGRAM_BATCH_SIZE):
        yield hash_to_buckets(
            byte_windows[start : start + _TRIGRAM_BATCH_SIZE] & np.uint64(0xFFFFFF),
            _BUCKET_BITS,
        )


def _text_posterior(model: TrigramModel, text: Column) -> Column:
    """Return per-language likelihoods normalized to sum to 1, or zeros if the text has no letters."""
    log_probs = model.log_probabilities

    @arrow_udf("array<double>")
    def text_posterior(texts: pa.Array) -> pa.Array:
        log_scores = np.zeros((len(texts), len(log_probs)))
        for row_scores, row_text in zip(log_scores, texts):
            for buckets in _iter_trigram_hashes(row_text.as_py()):
                row_scores += log_probs.take(buckets, axis=1).sum(axis=1)
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        odds = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / 3)
        return matrix_to_list_array(
            odds
            / odds.sum(axis=1, keepdims=True)
            * log_scores.any(axis=1, keepdims=True)
        )

    return text_posterior(text)


def _declaration_likelihoods(
    votes_by_declared: dict, n_languages: int, smoothing: float
) -> np.ndarray:
    """Estimate ``P(declared | language)``, indexed in that order, from rows that declare one."""
    prior_odds = 1 + (_DECLARED_ODDS - 1) * np.eye(n_languages)
    observed = np.array(
        [votes_by_declared.get(i, np.zeros(n_languages)) for i in range(n_languages)]
    )
    counts = observed + smoothing * prior_odds / prior_odds.sum(axis=0)
    return counts / counts.sum(axis=0)


def _compute_host_priors(
    votes_df: DataFrame,
    vote_sum: Column,
    languages: tuple[str, ...],
    global_counts: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each ``host`` with its ``host_vote`` and a ``domain_prior`` from the other hosts."""
    hosts_df = votes_df.groupBy("host").agg(vote_sum)
    hosts_df = hosts_df.withColumns(
        {
            "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
        }
    )
    hierarchy_df = hosts_df.withColumnRenamed("vote", "host_vote")
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(vote_sum).toDF(level, f"{level}_vote")
        hierarchy_df = splittable_join(hierarchy_df, totals_df, level)

    def sibling_counts(child_col: str, parent_col: str) -> Column:
        return zip_with(
            parent_col, child_col, lambda total, x: greatest(total - x, lit(0))
        )

    suffix_matches = [
        col("suffix").isin(list(SUFFIX_LANGUAGES.get(code, ()))) for code in languages
    ]
    suffix_odds = array(
        *(when(is_match, _SUFFIX_ODDS).otherwise(1.0) for is_match in suffix_matches)
    )
    prior = _multiply_elementwise(lit(global_counts), suffix_odds)
    prior = _smooth_counts(
        sibling_counts("domain_vote", "suffix_vote"), prior, smoothing
    )
    prior = _smooth_counts(sibling_counts("host_vote", "domain_vote"), prior, smoothing)
    return materialize(
        hierarchy_df.select("host", "host_vote", prior.alias("domain_prior"))
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return bind(weights, divide_by_sum)


def _smooth_counts(counts: Column, prior: Column, smoothing: float) -> Column:
    """Add ``smoothing`` pseudocounts in proportion to the prior (Dirichlet smoothing)."""
    return zip_with(
        counts, _normalize(prior), lambda count, prob: count + smoothing * prob
    )
