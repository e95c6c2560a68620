"""Readers for raw downloads: the register's CSV part files and accounts PDFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.functions.pdf import is_pdf
from firmwatch.operators.register_files import (
    FILE_PATTERN,
    RegisterParseResult,
    parse_register,
)
from firmwatch.operators.skew import lookup_join
from firmwatch.session import checkpoint


def read_register(
    spark: SparkSession, root: str, rows_per_file: int | None = None
) -> RegisterParseResult:
    """Parse every register file under ``root``; see :func:`parse_register`."""
    return parse_register(read_register_lines(spark, root), rows_per_file)


def read_register_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the register files under ``root`` as lines with per-file line numbers.

    Large files are split into blocks and read in parallel. A line number is the position within its block plus
    the line count of the file's preceding blocks, so the per-file window sees only one summary row per block.
    The lines are checkpointed because a second scan could produce different splits after the cluster is resized.
    """
    lines = checkpoint(
        spark.read.text(
            str(root), recursiveFileLookup=True, pathGlobFilter=FILE_PATTERN
        ).selectExpr(
            "struct(_metadata.file_path, _metadata.file_block_start) AS block",
            "monotonically_increasing_id() AS slot",
            "value AS line",
        )
    )
    cumulative_lines = (
        "sum(lines) OVER (PARTITION BY block.file_path ORDER BY block.file_block_start)"
    )
    block_offsets = (
        lines.groupBy("block")
        .agg(F.expr("count(*) AS lines"), F.expr("max(slot) AS last_slot"))
        .selectExpr("block", f"{cumulative_lines} - last_slot AS shift")
    )
    lines_with_offsets = lookup_join(lines, block_offsets, "block", spread_by="slot")
    return lines_with_offsets.selectExpr(
        "block.file_path", "slot + shift AS line_no", "line"
    )


def read_accounts_pdfs(spark: SparkSession, root: str, filings: DataFrame) -> DataFrame:
    """Read files named ``<company number>.pdf`` directly in ``root`` as ``accounts_pdfs`` rows.

    ``filings`` provides each company's ``filing_date`` and ``description``. Files that are not PDFs,
    or whose company has no filing, are dropped.
    """
    pdf_files = spark.read.load(str(root), "binaryFile", pathGlobFilter="*.pdf").filter(
        is_pdf("content")
    )
    company_pdfs = pdf_files.withColumn(
        "company_number", F.regexp_extract("path", r"([^/]+)\.pdf$", 1)
    )
    return company_pdfs.join(filings, "company_number").selectExpr(
        "company_number",
        "filing_date",
        "description AS accounts_type",
        "content AS pdf_bytes",
        "octet_length(content) AS size_bytes",
        "modificationTime AS fetched_at",
    )
