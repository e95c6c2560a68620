"""Batch inference over stored PDFs with a caller-supplied document model."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from firmwatch.functions.pdf import text_layer
from firmwatch.functions.sql import sql_literal
from firmwatch.operators.disclosures import replies_to_transcripts

DocumentReader = Callable[[bytes], str]

# Prompt for a hosted model, requesting the response schema that the extraction job accepts.
EXTRACTION_PROMPT = """\
Read the attached company accounts and report on three warning signs, using nothing but the document.

going_concern: the accounts or their auditor express material uncertainty about the company's survival, or
the accounts are not drawn up on the going concern basis. The routine statement of that basis is no warning.
auditor_resignation: the auditor resigned or was removed. Reappointment is no warning.
related_party: a material transaction took place with a director, a director's close family, key management
or a business connected with a director. Balances within a group, a statement that there were no such
transactions, and a claimed disclosure exemption are no warnings.

Reply with one JSON object and nothing else. Under each of the three names put an object with "present"
(true or false; false if unsure) and "evidence" (the sentence you rely on, word for word, or ""). Under
"accounts_kind" put one of full, dormant, micro, abridged or unknown.
"""

_PDF_EOF_MARKER = b"%%EOF"


@dataclass(frozen=True)
class DocumentModel:
    """A named model. ``load`` runs once per task and returns the per-document inference function.

    ``finish`` is an optional post-processing step in Spark that rewrites the ``response`` column of a DataFrame.
    """

    name: str
    load: Callable[[], DocumentReader]
    prompt_version: str = "v1"
    finish: Callable[[DataFrame], DataFrame] | None = None


def infer_documents(pdfs: DataFrame, model: DocumentModel) -> DataFrame:
    """Run the model on every non-null PDF and return its raw ``response``, or the ``error`` if it failed.

    Each row records the model name, prompt version and PDF digest. Every evaluation of the result calls the model
    again, so materialise it before use.
    """
    load_model = model.load

    def infer_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for batch in batches:
            reader = reader or load_model()
            results = [_try_read(reader, pdf) for pdf in batch["pdf_bytes"]]
            yield batch.drop(columns="pdf_bytes").join(
                pd.DataFrame(results, columns=["response", "error"])
            )

    responses = (
        pdfs.where("pdf_bytes IS NOT NULL")
        .selectExpr("company_number", "sha2(pdf_bytes, 256) AS pdf_sha256", "pdf_bytes")
        .mapInPandas(
            infer_batches,
            "company_number STRING, pdf_sha256 STRING, response STRING, error STRING",
        )
    )
    return (model.finish(responses) if model.finish else responses).selectExpr(
        "company_number",
        f"{sql_literal(model.name)} AS model",
        "response",
        "error IS NOT NULL AS failed",
        "error",
        "pdf_sha256",
        f"{sql_literal(model.prompt_version)} AS prompt_version",
    )


def _try_read(reader: DocumentReader, pdf: bytes) -> tuple[str | None, str | None]:
    """Return ``(response, error)``. The model is external code, so any exception fails only this document."""
    try:
        return str.encode(reader(bytes(pdf))).decode(), None
    except Exception as error:
        return None, ascii(error)


def _require_complete_pdf(pdf: bytes) -> bytes:
    """Reject a truncated PDF, since finding no warning in a partial document is inconclusive."""
    if _PDF_EOF_MARKER not in pdf:
        raise ValueError("the PDF is cut off")
    return pdf


def _compute_digest(pdf: bytes) -> str:
    return hashlib.sha256(_require_complete_pdf(pdf)).hexdigest()


def _extract_text(pdf: bytes) -> str:
    return text_layer(_require_complete_pdf(pdf))


# Two models that need no external service. The first hashes complete PDFs. The second extracts text from text-only
# PDFs, applies phrase rules in Spark and responds in the EXTRACTION_PROMPT format; it fails on every other PDF.
DIGEST_MODEL = DocumentModel("digest", lambda: _compute_digest)
PHRASE_READER_MODEL = DocumentModel(
    "phrase-reader", lambda: _extract_text, finish=replies_to_transcripts
)
