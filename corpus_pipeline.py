"""Pipeline from raw documents to a token store: language ID, near-deduplication, decontamination, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written as
Parquet to shared storage and read back by the next stage, so executor loss never recomputes an earlier stage. All
stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.llm.decontamination import remove_contaminated
from firmwatch.llm.language import train_language_model, with_language
from firmwatch.llm.mixing import cyclic_weights, mix_sources, replicate_documents
from firmwatch.llm.near_duplicates import remove_near_duplicates
from firmwatch.llm.queries import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    TRAINING_TOKENIZER,
    read_table,
)
from firmwatch.llm.token_store import read_documents, write_token_store
from firmwatch.llm.tokenizing import resolve_tokenizer_path
from firmwatch.session import new_scratch_dir

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below ``MIN_LANGUAGE_SCORE`` for every labelled language.

    If no document has a ``lang`` label, keep every document that contains a letter.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = with_language(_wrap_document_struct(docs, "text"), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster."""
    return remove_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def apply_source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document yields zero to three rows, all with its original id."""
    mix_plan_df = mix_sources(
        _wrap_document_struct(docs, "doc_id", "source", "text"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return replicate_documents(mix_plan_df).select("document.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to a new token store and return each row's position, checksum and ``store`` directory."""
    store_dir = new_scratch_dir(spark)
    write_token_store(
        docs, store_dir, resolve_tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    return read_documents(spark, store_dir, with_ids=False).withColumn(
        "store", F.lit(store_dir)
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", apply_source_mixing),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    scratch_dir = new_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def _wrap_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, F.struct("*").alias("document"))
