"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. Every stage handles nulls in any column, empty and very long texts, duplicate rows,
extra columns and empty input.
"""

import os
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from recoup.llm.columns import scratch_name, sanitize_text
from recoup.llm.language import fit_language_model, filter_by_language_score
from recoup.llm.packing import assemble_sequences
from recoup.llm.pseudonyms import pseudonymise
from recoup.llm.quality import fit_quality, filter_by_quality
from recoup.llm.queries import (
    PSEUDONYM_KEY_ENV_VAR,
    pack_documents_with_ids,
    read_table,
)
from recoup.llm.secret_scan import mask_secrets
from recoup.llm.simhash import drop_near_duplicates
from recoup.runtime import output_folder
from recoup.sources.files import escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and texts that a compression-based classifier rates as low quality.

    Without labels, only null and empty texts are dropped.
    """
    return filter_by_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that match none of the languages in ``lang``. Keep all documents if there are no language labels."""
    model = fit_language_model(docs)
    return filter_by_language_score(docs, model) if model.trees else docs


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask credentials, pseudonymise PII and adjust ``n_chars`` by the change in text length. No rows are dropped.

    If no key is set in the environment, a random key is generated and not persisted.
    """
    if not (key := os.environ.get(PSEUDONYM_KEY_ENV_VAR, "").encode()):
        warnings.warn(
            f"{PSEUDONYM_KEY_ENV_VAR} is not set, so no one can restore or repeat these pseudonyms",
            stacklevel=2,
        )
    original_length_col = scratch_name("length")
    text_length = length(sanitize_text("text"))
    masked_df = pseudonymise(
        mask_secrets(docs.withColumn(original_length_col, text_length)),
        key or secrets.token_bytes(),
        spans=None,
    )
    if "n_chars" in docs.columns:
        masked_df = masked_df.withColumn(
            "n_chars", col("n_chars") + (text_length - col(original_length_col))
        )
    return masked_df.drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token IDs, to a sequence. A null or empty text counts as one token."""
    return pack_documents_with_ids(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, write the training ``sequences``, and return the packed chunks.

    Each stage's result is written as Parquet under its name in ``output`` (by default a new directory inside
    ``spark.checkpoint.dir``) and read back as the next stage's input. Existing data is never overwritten.
    """
    output_dir = output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    assemble_sequences(docs).write.parquet(f"{output_dir}/sequences")
    return docs
