"""Queries that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.llm.decontamination import find_benchmark_overlaps
from firmwatch.llm.language import train_language_model, with_language
from firmwatch.llm.licenses import scan_licenses
from firmwatch.llm.mixing import cyclic_weights, mix_sources
from firmwatch.llm.near_duplicates import find_near_duplicate_groups
from firmwatch.llm.notices import build_notice_templates
from firmwatch.llm.page_differencing import extract_main_text
from firmwatch.llm.token_counts import count_tokens
from firmwatch.llm.token_store import read_documents, write_token_store
from firmwatch.llm.tokenizing import resolve_tokenizer_path
from firmwatch.llm.top_k import quantize, top_k_by_inner_product
from firmwatch.llm.toxicity import train_severity_model, with_severity
from firmwatch.session import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model trained on ``labels.toxic``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return with_severity(documents, train_severity_model(documents, labels)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted source mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(documents, cyclic_weights(SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion_probability",
    )


def token_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to a new shared directory and read back each document's location and checksum."""
    store_dir = new_scratch_dir(spark)
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_documents(spark, store_dir, with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 64)
    )
    return top_k_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, shingle_words=3, similarity=0.85, miss_probability=1e-6
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS STRING)) % 5 = 0 AS held_out"
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for standard license notices."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_notice_templates(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS BIGINT) AS n_chars",
        "partner",
        "n_shared_lines",
    )
