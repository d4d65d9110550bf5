"""Jobs that run each corpus operator on a directory of tables and return row-level results.

See ``sql`` for SQL equivalents of these jobs, or of their model-free parts, where possible.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from clipyard.llm.extraction import extract_main_text
from clipyard.llm.jaccard import jaccard_join
from clipyard.llm.language import (
    declared_language,
    identify_languages,
    train_trigram_model,
)
from clipyard.llm.mixing import make_round_robin_weighting, plan_mixture
from clipyard.llm.packing import pack_documents
from clipyard.llm.quality import apply_quality_rules
from clipyard.llm.repair import plan_repairs, get_repaired_turns
from clipyard.llm.scoring import score_texts, train_language_model
from clipyard.llm.search import build_index, quantize, find_top_matches
from clipyard.llm.sharding import assign_shards
from clipyard.llm.simhash import near_duplicate_groups
from clipyard.llm.tables import (
    read_conversations,
    read_documents,
    read_embeddings,
    read_pages,
)
from clipyard.llm.text import host_of, encode_utf8, word_count
from clipyard.llm.token_counts import count_tokens
from clipyard.llm.trie import build_trie, with_last_turns
from clipyard.sources.scratch import materialize

# Training mixture weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by quantized inner product, excluding itself.

    The queries are the embeddings whose ``vec_id`` is a multiple of ``query_every``.
    """
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    index = build_index(vectors)
    queries = index.rows.filter(col("vec_id") % query_every == 0)
    return find_top_matches(index, queries.withColumnRenamed("vec_id", "query_id"), k)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results for each document.

    ``base_failed`` flags documents that are too short or have too many repeated phrases.
    """
    results = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_rules = array(lit("too_short"), lit("repeated_phrases"))
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        *("kept", "failed_rules", "n_stop_words", "n_lines"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split, chosen by id hash."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and of each page's main text.

    The model is trained on the document labels. Pages also use their markup and URL host as
    signals; documents use their source in place of a host.
    """
    docs = read_documents(spark, data_dir)
    pages = read_pages(spark, data_dir)
    articles = extract_main_text(pages).select(
        "page_id",
        "text",
        host_of(col("url")).alias("origin"),
        declared_language(col("html")).alias("declared"),
    )
    texts = docs.select("doc_id", "text", col("source").alias("origin"))
    texts = texts.unionByName(materialize(articles), allowMissingColumns=True)
    return identify_languages(
        texts,
        train_trigram_model(docs),
        col("origin"),
        col("declared"),
        keep_text=False,
    ).select(
        "doc_id", "page_id", "origin", "declared", "language", "confidence", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram tokenization with a SentencePiece vocabulary."""
    model_path = model_path or resolve_tokenizer_path("piece_bpe_32k.model")
    token_counts = count_tokens(read_documents(spark, data_dir), model_path)
    return token_counts.select("doc_id", "source", "n_tokens")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    tokenizer_path = tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_path)
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so readers can verify the token ids."""
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source", "queue_offset", "ids"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, clustering by language, source and size.

    ``law`` is always "rows", meaning shards are balanced by row count. Changing the shard count
    recomputes all boundaries, so ``grown_shard`` is always null.
    """
    text = encode_utf8(col("text"))
    doc_metadata = read_documents(spark, data_dir).select(
        *("doc_id", "lang", "source"),
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize(doc_metadata), ["lang", "source", "size"], n_shards
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        *("lang", "source", "curve_index"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mixture, including repeats."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    mixture = plan_mixture(
        materialize(sizes), col("size"), make_round_robin_weighting(SOURCE_WEIGHTS)
    )
    return mixture.select(
        *("doc_id", "size", "source_size", "target"),
        (col("copies") * col("size")).alias("taken"),
        *("source", "copies"),
    )


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    percent: int = 85,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its Jaccard-linked component."""
    docs = read_documents(spark, data_dir)
    return jaccard_join(docs, shingle_words, percent, count_links=count_links).documents


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the number of words saved by sharing it."""
    turns = read_conversations(spark, data_dir)
    return with_last_turns(build_trie(turns).nodes, turns).drop("node", "parent")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost edits that make the roles in each conversation alternate."""
    return get_repaired_turns(plan_repairs(read_conversations(spark, data_dir)))


JOBS = (
    nearest_embeddings,
    document_quality,
    document_scores,
    near_duplicates,
    text_languages,
    page_texts,
    document_token_counts,
    packed_pieces,
    document_shards,
    source_mixture,
    similar_documents,
    conversation_prefixes,
    repaired_conversations,
)
