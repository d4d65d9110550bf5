"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return only the columns of the
documents table. Nulls, empty texts and duplicate rows are handled as documented by each stage's
operator, and an empty input produces an empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from clipyard.llm.jobs import SOURCE_WEIGHTS, resolve_tokenizer_path, with_checksums
from clipyard.llm.language import UNDETERMINED, identify_languages, train_trigram_model
from clipyard.llm.mixing import make_round_robin_weighting, plan_mixture, explode_copies
from clipyard.llm.packing import pack_documents
from clipyard.llm.quality import apply_quality_rules
from clipyard.llm.simhash import drop_near_duplicates
from clipyard.llm.tables import DOCUMENT_COLUMNS, read_documents
from clipyard.llm.text import word_count
from clipyard.sources.scratch import materialize, materialized_for


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts never pass."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a corpus language, and fill in a null ``lang``.

    The model is trained on the labelled documents in ``sf_dir``. If there are none, language
    identification is skipped and every document is kept.
    """
    model = train_trigram_model(read_documents(spark, sf_dir))
    if model.languages != (UNDETERMINED,):
        identified_df = identify_languages(docs, model, host=col("source")).filter(
            "kept"
        )
        docs = identified_df.withColumn("lang", coalesce("lang", "language"))
    return docs.select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting up to three copies of each document with the same id."""
    plan_df = plan_mixture(
        docs, word_count(col("text")), make_round_robin_weighting(SOURCE_WEIGHTS)
    )
    return explode_copies(plan_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each preserve the source mix; return their segments with token ids."""
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage to Parquet.

    Each intermediate table is deleted as soon as the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in upstream_stages:
            with cleanup_stack.pop_all():
                stage_table = materialized_for(spark, stage(spark, docs, sf_dir))
                docs = cleanup_stack.enter_context(stage_table)
        return materialize(final_stage(spark, docs, sf_dir))
