import json

from firmwatch.functions.markup import strip_markup
from firmwatch.operators.documents import (
    METADATA_MEDIA_TYPE,
    PDF_MEDIA_TYPE,
    XHTML_MEDIA_TYPE,
)
from firmwatch.plans import ingest
from firmwatch.queries.ingestion import accounts_text_run
from firmwatch.queries.statements import build_statement
from tests.support import (
    make_enrichment_row,
    make_filing,
    timestamp_at_minute,
    collect_sorted_rows,
    run_sql,
)


def make_document_metadata(*media_types):
    return json.dumps({"resources": dict.fromkeys(media_types)}).encode()


def land_downloads(env, downloads):
    """Land the downloads and one sampled company per document URL, using the URL as the company number."""
    doc_urls = sorted({url for url, *_ in downloads} | {"never"})
    env.land(
        "company_enrichment",
        [
            make_enrichment_row(url, filings=[make_filing("2026-01-01", url)])
            for url in doc_urls
        ],
    )
    env.land("sample_targets", [(url,) for url in doc_urls])
    env.land(
        "document_responses",
        [
            (response_id, *download, timestamp_at_minute(0))
            for response_id, download in enumerate(downloads)
        ]
        * 2,
    )


def test_text_is_stored_only_for_documents_with_resolved_format(site):
    land_downloads(
        site,
        [
            (
                "text",
                METADATA_MEDIA_TYPE,
                200,
                make_document_metadata(XHTML_MEDIA_TYPE, PDF_MEDIA_TYPE),
            ),
            ("text", XHTML_MEDIA_TYPE, 500, None),
            ("text", XHTML_MEDIA_TYPE, 200, "<p>caf\xe9 \U0001f4c8</p>".encode()),
            (
                "text failed",
                METADATA_MEDIA_TYPE,
                200,
                make_document_metadata(XHTML_MEDIA_TYPE, PDF_MEDIA_TYPE),
            ),
            ("text failed", XHTML_MEDIA_TYPE, 503, b"busy"),
            ("pdf", METADATA_MEDIA_TYPE, 200, make_document_metadata(PDF_MEDIA_TYPE)),
            ("pdf", XHTML_MEDIA_TYPE, 200, b"not offered"),
            ("no resources", METADATA_MEDIA_TYPE, 200, b'{"resources": []}'),
            ("gone", METADATA_MEDIA_TYPE, 404, make_document_metadata(PDF_MEDIA_TYPE)),
            (
                "text timed out",
                METADATA_MEDIA_TYPE,
                200,
                make_document_metadata(XHTML_MEDIA_TYPE),
            ),
            ("text timed out", XHTML_MEDIA_TYPE, None, None),
            ("error page", METADATA_MEDIA_TYPE, 200, b"<html>\xff"),
        ],
    )
    ingest.store_accounts_text(site.book(), company="pdf")
    assert site.book()["accounts_documents"].count() == 1
    ingest.store_accounts_text(site.book())
    assert collect_sorted_rows(
        site.book()["accounts_documents"],
        "company_number",
        "doc_format",
        "doc_text",
        "char_count",
    ) == [
        ("gone", None, None, 0),
        ("no resources", None, None, 0),
        ("pdf", "pdf_only", None, 0),
        ("text", "xhtml", "caf\xe9 \U0001f4c8", 6),
        ("text failed", "pdf_only", None, 0),
    ]
    assert collect_sorted_rows(site.book()["skipped_texts"]) == [
        ("error page", "metadata_unreadable"),
        ("never", "metadata_not_landed"),
        ("text timed out", "xhtml_not_landed"),
    ]


def test_accounts_text_run_adds_exactly_the_pending_documents_with_resolved_format(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    new_documents = run_sql(
        data_dir,
        f"""SELECT company_number, filing_date, description, doc_format, payload
            FROM ({build_statement("pending_documents")})
            JOIN ({build_statement("choose_document_format")}) USING (doc_url)
            LEFT JOIN (FROM ({build_statement("last_downloads")}) WHERE media_type = '{XHTML_MEDIA_TYPE}') USING (doc_url)
            WHERE kind = 'text' AND problem IS NULL""",
    )
    expected = collect_sorted_rows(
        run_sql(
            data_dir, "SELECT * EXCLUDE (fetched_at), false FROM accounts_documents"
        )
    )
    for *columns, payload in collect_sorted_rows(new_documents):
        text = strip_markup(payload) if columns[-1] == "xhtml" else None
        expected.append((*columns, text, len(text or ""), True))
    assert collect_sorted_rows(accounts_text_run(spark, str(data_dir))) == sorted(
        expected
    )


def test_only_valid_pdfs_are_stored(site):
    land_downloads(
        site,
        [
            ("good", PDF_MEDIA_TYPE, 200, b"%PDF-1.4\xff\x00"),
            ("page", PDF_MEDIA_TYPE, 200, b"<html>"),
            ("empty", PDF_MEDIA_TYPE, 200, None),
            ("then failed", PDF_MEDIA_TYPE, 200, b"%PDF"),
            ("then failed", PDF_MEDIA_TYPE, 500, b"%PDF"),
        ],
    )
    for limit in (2, None):
        ingest.store_accounts_pdfs(site.book(), limit=limit)
    assert collect_sorted_rows(
        site.book()["accounts_pdfs"], "company_number", "pdf_bytes", "size_bytes"
    ) == [("good", b"%PDF-1.4\xff\x00", 10)]
    assert collect_sorted_rows(site.book()["refused_pdfs"]) == [
        ("empty", "not_a_pdf"),
        ("never", "not_landed"),
        ("page", "not_a_pdf"),
        ("then failed", "status_500"),
    ]


def test_pdf_import_upserts_valid_files_for_known_companies(site):
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(number, filings=[make_filing("2026-01-01", number)])
            for number in ("01", "02")
        ],
    )
    site.land(
        "accounts_pdfs",
        [
            {"company_number": number, "pdf_bytes": b"%PDF old"}
            for number in ("01", "02")
        ],
    )
    pdf_dir = site.root / "files"
    pdf_dir.mkdir()
    for file_name, content in {
        "01.pdf": b"%PDF new",
        "02.pdf": b"<html>",
        "03.pdf": b"%PDF unknown",
    }.items():
        (pdf_dir / file_name).write_bytes(content)
    ingest.import_accounts_pdfs(site.book(), str(pdf_dir))
    assert collect_sorted_rows(
        site.book()["accounts_pdfs"], "company_number", "pdf_bytes"
    ) == [("01", b"%PDF new"), ("02", b"%PDF old")]
