"""Queries that run each operator with its production settings on a full table of a corpus folder.

The folder contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url). Large outputs, such as token IDs, are reported as
digests so that two runs can be compared row by row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
    when,
)

from recoup.llm.alignment import align_tokenizers
from recoup.llm.bpe import encode_and_decode
from recoup.llm.embeddings import find_near_duplicate_vectors
from recoup.llm.infilling import fill_in_middle, restore_text
from recoup.llm.language import fit_language_model, identify_languages
from recoup.llm.packing import DEFAULT_CAPACITY, pack_pieces
from recoup.llm.pieces import chunk_documents
from recoup.llm.pseudonyms import pseudonymise
from recoup.llm.quality import fit_quality, score_quality
from recoup.llm.secret_scan import GENERAL_RULES, find_secrets
from recoup.llm.simhash import near_duplicate_texts
from recoup.llm.tasks import stored
from recoup.llm.token_files import read_token_files, write_token_files
from recoup.llm.urls import apply_url_rules
from recoup.llm.words import vocabulary_file
from recoup.runtime import output_folder
from recoup.sources.files import escape_glob

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
END_OF_STORED_DOCUMENT = 0
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

PSEUDONYM_KEY_ENV_VAR = "RECOUP_PSEUDONYM_KEY"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
URL_RULES_SQL = f"SELECT * FROM (VALUES {', '.join(map(repr, URL_RULES))}) AS rules(verdict, host, path)"

# DuckDB reference query for ``page_verdicts``. It checks every rule against every page.
PAGE_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN ({URL_RULES_SQL}) AS rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# DuckDB reference query for ``infilled_documents``. It splits each text into a list of tokens.
INFILLED_DOCUMENTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, len(tokens) AS n, tokens,
           [('0x' || substr(sha256('42:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM (
        SELECT *, regexp_extract_all(coalesce(text, ''), '[ \t-\r]*[^ \t-\r]+|[ \t-\r]+') AS tokens FROM documents
    )
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(tokens[1:low], ''), '') AS head,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{escape_glob(os.fspath(folder))}/{table_name}.parquet")


def get_pseudonym_key() -> bytes:
    """Read the secret key from the environment variable named by ``PSEUDONYM_KEY_ENV_VAR``.

    There is no default, because a known key would let anyone reverse the pseudonyms.
    """
    if not (key := os.environ.get(PSEUDONYM_KEY_ENV_VAR)):
        raise ValueError(
            f"set {PSEUDONYM_KEY_ENV_VAR} to a secret key for the pseudonyms"
        )
    return key.encode()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(5, 0)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. One third are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(3, 1)
    )
    model = fit_quality(
        docs.filter("NOT held_out"), read_table(spark, folder, "labels")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "good_bytes",
        "bad_bytes",
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest document ID in its near-duplicate cluster."""
    clustered = near_duplicate_texts(read_table(spark, folder, "documents"))
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.95), its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of ``GENERAL_RULES`` matches."""
    scanned = find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    general_kinds = [rule.kind for rule in GENERAL_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in general_kinds
        ),
        sha2(format_spans(filter_by_kind(*general_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, along with the matching rule."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), spark.sql(URL_RULES_SQL)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    tokenized = encode_and_decode(
        read_table(spark, folder, "documents"), vocabulary_file(MULTILINGUAL_RANKS)
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal data pseudonymised, and the positions of the replacements."""
    pseudonymised = pseudonymise(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        get_pseudonym_key(),
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(personal_data)) AS n_replaced", "personal_data"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum in place of its token IDs."""
    return pack_pieces(
        _pack_with_checksums(read_table(spark, folder, "documents")).drop("ids"),
        DEFAULT_CAPACITY,
    )


def pack_documents_with_ids(docs: DataFrame) -> DataFrame:
    """Pack like ``packed_documents``, but include each chunk's ``ids``, which are joined back after packing."""
    chunks = stored(
        _pack_with_checksums(docs).withColumn("serial", monotonically_increasing_id())
    )
    packing_plan = pack_pieces(chunks.drop("ids"), DEFAULT_CAPACITY)
    return (
        packing_plan.hint("shuffle_hash")
        .join(chunks.select("serial", "ids"), "serial")
        .drop("serial")
    )


def stored_token_digests(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write token files to ``output_path``, then read them back and return each document's offset and checksum."""
    token_dir = output_folder(spark, output_path)
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, token_dir, vocabulary_file(PACKING_TOKENIZER), END_OF_STORED_DOCUMENT
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and of the restored text."""
    digests = sha2("output", 256).alias("output_sha256"), sha2(
        restore_text(), 256
    ).alias("restored_sha256")
    infilled = fill_in_middle(read_table(spark, folder, "documents"))
    return infilled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, reporting the aligned groups as a digest."""
    aligned = align_tokenizers(
        read_table(spark, folder, "documents"),
        vocabulary_file(PACKING_TOKENIZER),
        vocabulary_file(PIECE_MODEL),
        groups_as=lambda groups: when(groups == "", "").otherwise(sha2(groups, 256)),
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def _pack_with_checksums(docs: DataFrame) -> DataFrame:
    chunks = chunk_documents(
        docs,
        vocabulary_file(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        DEFAULT_CAPACITY.tokens,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Whether a document's id falls into one fold. A document without an id is never learned from either."""
    return expr(
        f"coalesce(crc32(string(doc_id)) % {num_folds} = {fold}, true) AS held_out"
    )
