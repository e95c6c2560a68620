"""Jobs that run model inference on accounts PDFs and parse the stored or logged responses into warning flags."""

import math
from collections.abc import Iterator
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators import documents, extraction
from firmwatch.operators.inference import (
    PHRASE_READER_MODEL,
    DocumentModel,
    infer_documents,
)
from firmwatch.operators.merge import deduplicate_by_max, drop_stale_updates
from firmwatch.operators.ranking import limit_rows
from firmwatch.operators.skew import filter_by_keys
from firmwatch.operators.worklists import filter_by_company
from firmwatch.plans.book import TableCatalog
from firmwatch.session import checkpoint, new_scratch_dir

# Defaults for the approximate number of documents per slice and the maximum number of commits per run.
DOCUMENTS_PER_COMMIT = 1500
MAX_COMMITS = 100

# Each commit is a Spark job, so a fast model's slices are batched into one commit, up to about this much uncommitted work.
TARGET_SECONDS_PER_COMMIT = 60

# Approximate maximum number of documents that one task partitions into slices during staging.
_STAGED_ROWS_PER_TASK = 100_000


def ask_model(
    book: TableCatalog,
    model: DocumentModel,
    company: str | None = None,
    limit: int | None = None,
    commits: int | None = None,
    tasks: int | None = None,
    retry_failed: bool = False,
    refresh: bool = False,
) -> None:
    """Store the model's raw response for every PDF that it has not processed yet, or for all PDFs with ``refresh``.

    Each response records the digest of its PDF, so a replaced document is reprocessed. The work is committed in
    ``commits`` slices, so an interruption loses at most one slice of calls. A refresh under a new prompt version
    is also resumable. Without ``commits``, an interruption loses one slice or about ``TARGET_SECONDS_PER_COMMIT``
    of work, whichever is greater. ``tasks`` limits the number of concurrent calls, for rate-limited services.
    """
    processed = get_latest_model_responses(book, model.name)
    if retry_failed:
        processed = processed.filter("NOT failed")
    targets = filter_by_company(book["pdf_digests"], company)
    if refresh:
        processed_with_prompt = processed.filter(
            F.col("prompt_version") == model.prompt_version
        )
        remaining = _find_unprocessed_pdfs(targets, processed_with_prompt)
        pending = targets.select("company_number") if remaining.isEmpty() else remaining
    else:
        pending = _find_unprocessed_pdfs(targets, processed)

    pending = checkpoint(limit_rows(pending, ["company_number"], limit))
    num_pdfs = pending.count()
    num_slices = min(
        commits or min(math.ceil(num_pdfs / DOCUMENTS_PER_COMMIT), MAX_COMMITS),
        num_pdfs,
    )
    for batch in _iter_pdf_batches(
        filter_by_keys(book["accounts_pdfs"], pending),
        num_pdfs,
        num_slices,
        paced=not commits,
    ):
        responses = infer_documents(
            batch if tasks is None else batch.repartition(tasks, "company_number"),
            model,
        )
        book.append(
            "model_answers", responses.withColumn("answered_at", F.current_timestamp())
        )


def get_latest_model_responses(book: TableCatalog, model_name: str) -> DataFrame:
    """Return each company's latest response from the given model, as stored by :func:`ask_model`."""
    return deduplicate_by_max(
        _get_model_responses(book, model_name), ["company_number"], ["answered_at"]
    )


def extract_flags(
    book: TableCatalog,
    company: str | None = None,
    limit: int | None = None,
    model_name: str | None = None,
) -> None:
    """Upsert each company's warning flags from its latest accepted reply, and quarantine the rejected replies.

    Replies come from the landed call log or, if ``model_name`` is given, from that model's stored responses.
    Regardless of its source, an older reply never overwrites flags from a newer one.
    """
    if model_name is None:
        replies = extraction.parse_extraction_replies(book["model_calls"])
    else:
        responses = _get_model_responses(book, model_name).selectExpr(
            "bigint(NULL) AS call_id",
            "company_number",
            "model",
            "response",
            "answered_at AS called_at",
        )
        replies = extraction.parse_replies(responses)
    replies = checkpoint(filter_by_company(replies, company))

    companies_with_pdf = filter_by_company(
        book["pdf_digests"].select("company_number"), company
    )
    flags = extraction.extracted_flags(
        replies, limit_rows(companies_with_pdf, ["company_number"], limit)
    )
    if book.is_stored("extracted_flags"):
        flags = drop_stale_updates(
            flags, book["extracted_flags"], ["company_number"], ["extracted_at"]
        )
    book.write(
        upsert={"extracted_flags": flags},
        replace={"rejected_replies": extraction.rejected_replies(replies)},
    )


def analyze_accounts(
    book: TableCatalog, model: DocumentModel = PHRASE_READER_MODEL
) -> DataFrame:
    """Run the model on the stored PDFs and return one row per PDF, with its findings or an ``error``.

    The ``model`` must reply in the format set by :data:`firmwatch.operators.inference.EXTRACTION_PROMPT`. Findings
    are null, never false, when it could not read the whole document or its reply is invalid.
    """
    ask_model(book, model)
    base_columns = ["company_number", "model", "error"]
    responses = get_latest_model_responses(book, model.name).join(
        book["pdf_digests"], "company_number", "left_semi"
    )
    parsed = extraction.parse_replies(responses.select(*base_columns, "response"))
    return parsed.withColumn(
        "error", F.expr("nvl(error, nullif(outcome, 'accepted'))")
    ).select(*base_columns, *extraction.FINDING_COLUMNS)


def reread_accounts(
    book: TableCatalog,
    model: DocumentModel = PHRASE_READER_MODEL,
    refresh: bool = False,
) -> DataFrame:
    """Upsert newly delivered PDFs and rerun extraction on those that changed, to keep the warning flags current.

    Returns each company's PDF digest, the action taken, and its flags with the digest of their source PDF. A
    failed extraction leaves the previous flags in place. The ``outdated_readings`` report lists those companies,
    and ``refused_scans`` lists the delivered files that are not PDFs.
    """
    if not book.is_stored("pdf_digests"):
        book.rebuild("pdf_digests")
    ask_model(book, model)

    scans = book["accounts_scans"]
    previous_digests = book["pdf_digests"].withColumnRenamed(
        "pdf_sha256", "replaced_sha256"
    )
    scan_updates = checkpoint(
        documents.find_scans_to_upsert(scans, book["accounts_pdfs"])
    )
    book.store_pdfs(
        book.upsert,
        documents.build_scan_pdf_rows(scans, scan_updates),
        scan_updates.select("company_number"),
    )
    ask_model(book, model, refresh=refresh)
    extract_flags(book, model_name=model.name)

    response_digests = _get_model_responses(book, model.name).selectExpr(
        "company_number",
        "model",
        "answered_at AS extracted_at",
        "pdf_sha256 AS read_sha256",
    )
    flags_with_digest = book["extracted_flags"].join(
        response_digests, ["company_number", "model", "extracted_at"], "left"
    )
    result = book["accounts_pdfs"].select("company_number", "filing_date")
    for df in (scan_updates, previous_digests, book["pdf_digests"], flags_with_digest):
        result = result.join(df, "company_number", "left")
    reread_condition = "true" if refresh else "NOT pdf_sha256 <=> replaced_sha256"
    result = checkpoint(
        result.selectExpr(
            "company_number",
            "coalesce(action, 'kept') AS action",
            "filing_date",
            "pdf_sha256",
            f"pdf_sha256 IS NOT NULL AND {reread_condition} AS reread",
            "read_sha256",
            *extraction.FINDING_COLUMNS,
        )
    )
    outdated = result.filter("read_sha256 <> pdf_sha256").select(
        "company_number", "pdf_sha256", "read_sha256"
    )
    book.replace(
        {"refused_scans": documents.refused_scans(scans), "outdated_readings": outdated}
    )
    return result


def _get_model_responses(book: TableCatalog, model_name: str) -> DataFrame:
    return book["model_answers"].filter(F.col("model") == model_name)


def _find_unprocessed_pdfs(digests: DataFrame, responses: DataFrame) -> DataFrame:
    return digests.join(
        responses, ["company_number", "pdf_sha256"], "left_anti"
    ).select("company_number")


def _iter_pdf_batches(
    pdfs: DataFrame, num_pdfs: int, num_slices: int, paced: bool
) -> Iterator[DataFrame]:
    """Yield the PDFs in ``num_slices`` batches or, if ``paced``, in fewer while the caller processes them quickly.

    The PDFs are staged once, partitioned by slice, so each batch scans only its own data. Batches run sequentially,
    so each is staged as evenly sized files for all cores, regardless of how the source was partitioned.
    """
    pdfs = pdfs.select("company_number", "pdf_bytes")
    if num_slices > 1:
        staging_dir = new_scratch_dir(pdfs.sparkSession)
        sliced = pdfs.withColumn(
            "slice", F.expr(f"pmod(xxhash64(company_number), {num_slices})")
        )
        num_cores = pdfs.sparkSession.sparkContext.defaultParallelism
        num_partitions = num_cores * math.ceil(
            num_pdfs / (num_cores * _STAGED_ROWS_PER_TASK)
        )
        sliced.repartition(num_partitions, "company_number").write.partitionBy(
            "slice"
        ).parquet(staging_dir)
        staged = pdfs.sparkSession.read.schema(sliced.schema).parquet(staging_dir)
        slice_ranges = (
            _iter_adaptive_ranges(num_slices)
            if paced
            else ((i, i + 1) for i in range(num_slices))
        )
        yield from (
            staged.filter(f"slice >= {start} AND slice < {end}")
            for start, end in slice_ranges
        )
    elif num_slices:
        yield pdfs


def _iter_adaptive_ranges(num_slices: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive slice ranges, each sized from the previous range's processing time and at most twice its size."""
    start, size = 0, 1
    while start < num_slices:
        start_time = monotonic()
        yield start, start + size
        start += size
        size = max(
            1,
            int(
                size / max((monotonic() - start_time) / TARGET_SECONDS_PER_COMMIT, 0.5)
            ),
        )
