"""All model replies and accounts sentences in this module are synthetic test data."""

import hashlib
import json
from decimal import Decimal

import pytest

from firmwatch.functions.text import split_words, has_phrase, words_may_have_phrase
from firmwatch.operators.disclosures import extract_disclosures, replies_to_transcripts
from firmwatch.operators.evaluation import evidence_grounding, extraction_metrics
from firmwatch.operators.extraction import parse_extractions
from firmwatch.operators.inference import DocumentModel
from firmwatch.operators.quality import result_set_diff
from firmwatch.operators.search import search_accounts
from firmwatch.operators.usage import TokenPrices, inference_cost
from firmwatch.plans import reading
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS
from firmwatch.queries import accounts
from firmwatch.queries.settings import create_book
from tests.support import (
    make_model_call,
    make_df,
    make_model_reply,
    collect_sorted_rows,
    run_sql,
)


def test_invalid_replies_are_rejected_with_reason(spark):
    cases = [
        (
            f"\xa0```json\n{make_model_reply(True, 'q', accounts_kind='Micro')}\n``` ",
            ("accepted", True, "q", "Micro"),
        ),
        (make_model_reply("false", None), ("accepted", False, None, "unknown")),
        (
            make_model_reply("yes", accounts_kind=None),
            ("accepted", None, "", "unknown"),
        ),
        (None, ("no_reply", None, None, None)),
        ("", ("bad_json", None, None, None)),
        (f"Here it is: {make_model_reply()}", ("bad_json", None, None, None)),
        (f"{make_model_reply()} That is all.", ("bad_json", None, None, None)),
        (make_model_reply()[:-1], ("bad_json", None, None, None)),
        (
            make_model_reply(related_party={"present": True}),
            ("missing_field", None, None, None),
        ),
        (make_model_reply(related_party=True), ("missing_field", None, None, None)),
    ]
    calls = [
        make_model_call(call_id, "1", reply) for call_id, (reply, _) in enumerate(cases)
    ]
    parsed_df = parse_extractions(make_df(spark, "model_calls", calls * 2))
    rows = collect_sorted_rows(
        parsed_df,
        "call_id",
        "outcome",
        "going_concern",
        "going_concern_ev",
        "accounts_kind",
    )
    assert [row[1:] for row in rows] == [expected for _, expected in cases]


def test_latest_accepted_reply_is_upserted(site):
    site.land(
        "accounts_pdfs",
        [
            {"company_number": key, "pdf_bytes": pdf}
            for key, pdf in (("1", b"x"), ("2", b"x"), ("3", None))
        ],
    )
    site.land(
        "model_calls",
        [
            make_model_call(n, key, make_model_reply(True, f"call {n}"))
            for n, key in enumerate("11234")
        ]
        + [make_model_call(9, "1", "cut")],
    )
    reading.extract_flags(site.book(), limit=1)
    assert collect_sorted_rows(
        site.book()["extracted_flags"], "company_number", "going_concern_ev"
    ) == [("1", "call 1")]
    assert collect_sorted_rows(site.book()["rejected_replies"]) == [
        (9, "1", "bad_json", "cut")
    ]

    site.land(
        "model_calls", [make_model_call(10, "1", make_model_reply(True, "call 10"))]
    )
    reading.extract_flags(site.book())
    assert collect_sorted_rows(
        site.book()["extracted_flags"], "company_number", "going_concern_ev"
    ) == [("1", "call 10"), ("2", "call 2")]


def test_inference_runs_once_per_document_and_tolerates_failures(site):
    call_log_path = site.root / "asked"
    valid_reply = make_model_reply(True, "quote")

    def stub_predict(pdf):
        with call_log_path.open("ab") as log:
            log.write(pdf)
        return {b"a": valid_reply, b"b": "no idea", b"c": None}[pdf]

    model = DocumentModel("stub", lambda: stub_predict)
    site.land(
        "accounts_pdfs",
        [{"company_number": key, "pdf_bytes": key.encode()} for key in "abcd"]
        + [("e",)],
    )
    reading.ask_model(site.book(), model, limit=3, commits=2, tasks=2)
    rows = collect_sorted_rows(
        reading.analyze_accounts(site.book(), model),
        "company_number",
        "going_concern",
        "error",
    )

    assert bytes(sorted(call_log_path.read_bytes())) == b"abcd"
    assert rows[:2] == [("a", True, None), ("b", None, "bad_json")]
    assert [(key, error.partition("(")[0]) for key, _, error in rows[2:]] == [
        ("c", "TypeError"),
        ("d", "KeyError"),
    ]

    reading.ask_model(site.book(), model, retry_failed=True)
    assert bytes(sorted(call_log_path.read_bytes())) == b"abccdd"
    reading.extract_flags(site.book(), model_name="stub")
    assert collect_sorted_rows(
        site.book()["extracted_flags"], "company_number", "model"
    ) == [("a", "stub")]


def test_digest_model_receives_full_pdf_bytes(spark, data_root):
    pdfs = collect_sorted_rows(
        run_sql(
            data_root / "sf0.01",
            "SELECT company_number, pdf_bytes FROM accounts_pdfs WHERE pdf_bytes IS NOT NULL",
        )
    )
    expected = [
        (
            key,
            hashlib.sha256(pdf).hexdigest() if b"%%EOF" in pdf else None,
            b"%%EOF" not in pdf,
        )
        for key, pdf in pdfs
    ]
    assert (
        collect_sorted_rows(
            accounts.infer_documents(spark, str(data_root / "sf0.01")),
            "company_number",
            "response",
            "failed",
        )
        == expected
    )


def test_text_layer_extraction_meets_quality_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    book = create_book(spark, data_dir)
    extractions_df = accounts.scanned_accounts_reading(spark, data_dir)
    assert (
        extractions_df.count()
        == book["accounts_pdfs"].filter("pdf_bytes IS NOT NULL").count()
    )
    assert collect_sorted_rows(
        extraction_metrics(extractions_df, book["extraction_labels"]).filter(
            "flag = 'micro'"
        ),
        "passed",
    ) == [(True,)]


def test_negations_and_subjects_are_scoped_to_their_clause(spark):
    cases = {
        "A loan to a director bears no interest.": ["related_party"],
        "No loan of over £1,000 was made to a director.": [],
        "No funds are left, so there is doubt that the company can continue.": [
            "going_concern"
        ],
        "There is no doubt that the company can continue.": [],
        "The material uncertainty about going concern has been resolved.": [],
        "Doubtful debts fell last year, and administration costs will rise.": [],
        "The auditor resigned and no successor was found.": ["auditor_resignation"],
        "The auditor has not resigned.": [],
        "The auditor learned that the secretary resigned.": [],
        "The head of the audit committee stepped down.": [],
    }
    transcripts_df = spark.createDataFrame(
        [(text, text) for text in cases], "text STRING, response STRING"
    )
    replies = {
        text: json.loads(response)
        for text, response in replies_to_transcripts(transcripts_df).collect()
    }
    assert {
        text: [flag for flag in DISCLOSURE_EVIDENCE_COLUMNS if reply[flag]["present"]]
        for text, reply in replies.items()
    } == cases


def test_phrase_rules_respect_sentence_and_word_boundaries_and_negations(spark):
    cases = [
        (
            "Fine.\n A material\xa0uncertainty exists about going-concern! More.",
            "going_concern",
            "unknown",
        ),
        (
            "Prepared on the going concern basis. Other than that, abridged.",
            None,
            "abridged",
        ),
        ("There is no material uncertainty about going concern.", None, "unknown"),
        ("The independent auditor resigned in May.", "auditor_resignation", "full"),
        ("The auditorium was removed. A micro, dormant firm.", None, "dormant"),
        ("The company lent 90,000.50 to a director's son.", "related_party", "unknown"),
        (
            "No loan was made to a director. Directors lent to the group.",
            None,
            "unknown",
        ),
    ]
    documents = [
        {"company_number": str(n), "doc_text": case[0]}
        for n, case in enumerate([*cases, ("",), (None,)])
    ]
    rows = (
        extract_disclosures(make_df(spark, "accounts_documents", documents))
        .orderBy("company_number")
        .collect()
    )
    assert [
        (
            next((flag for flag in DISCLOSURE_EVIDENCE_COLUMNS if row[flag]), None),
            row.accounts_kind,
        )
        for row in rows
    ] == [case[1:] for case in cases]
    assert (rows[0].going_concern_ev, rows[0].related_party_ev) == (
        "A material\xa0uncertainty exists about going-concern!",
        "",
    )


@pytest.mark.parametrize(
    ("text", "phrase", "found"),
    [
        ("GOING-Concern", "going concern", True),
        ("\u0130loan\u212a", "Loan", True),
        ("At break-up value.", "break-up", True),
        ("Under section 519.", "519", True),
        ("The auditorium.", "auditor", False),
    ],
)
def test_word_prefilter_has_no_false_negatives(spark, text, phrase, found):
    predicates = has_phrase("text", [phrase]), words_may_have_phrase(
        split_words("text"), [phrase]
    )
    assert collect_sorted_rows(
        make_df(spark, "text STRING", [(text,)]).selectExpr(*predicates)
    ) == [(found, found)]


def test_grounding_ignores_case_whitespace_and_punctuation(spark):
    quotes = {
        "found": "A loan, of 5",
        "not_found": "a loan of 6",
        "no_evidence": "...",
        "no_text": "a loan",
    }
    calls = [
        make_model_call(
            n, key, make_model_reply(going_concern={"present": True, "evidence": quote})
        )
        for n, (key, quote) in enumerate(quotes.items())
    ]
    documents = [
        {"company_number": key, "doc_text": "There was a\nloan of \xa35."}
        for key in quotes
        if key != "no_text"
    ]
    grounding_df = evidence_grounding(
        parse_extractions(make_df(spark, "model_calls", calls)),
        make_df(spark, "accounts_documents", documents),
    )
    assert collect_sorted_rows(grounding_df, "company_number", "verdict") == sorted(
        zip(quotes, quotes)
    )


def test_metrics_merge_duplicate_labels_and_handle_nulls_and_zero_counts(spark):
    predictions_df = parse_extractions(
        make_df(
            spark,
            "model_calls",
            [
                make_model_call(1, "1", make_model_reply(True)),
                make_model_call(2, "2", make_model_reply(None)),
            ],
        )
    )
    labels_df = make_df(
        spark,
        "extraction_labels",
        [
            ("1", False, False),
            ("1", True, None),
            ("2", True, None),
            (None, True),
            ("3", True),
        ],
    )
    assert collect_sorted_rows(
        extraction_metrics(predictions_df, labels_df).drop("f1")
    ) == [
        ("auditor_resignation", 0, 0, 0, 0, 0.0, 0.0, False),
        ("going_concern", 1, 0, 1, 0, 1.0, 0.5, False),
        ("micro", 1, 1, 1, 0, 0.5, 0.5, False),
        ("related_party", 0, 1, 0, 0, 0.0, 0.0, False),
    ]


def test_result_set_diff_is_null_safe_and_ignores_order_and_duplicates(spark):
    actual_df = make_df(spark, "a STRING", [("a",), ("a",), ("b",), (None,)])
    assert (
        collect_sorted_rows(
            result_set_diff(
                actual_df, make_df(spark, "b STRING", [(None,), ("b",), ("a",)])
            )
        )
        == []
    )
    assert collect_sorted_rows(
        result_set_diff(actual_df, make_df(spark, "b STRING", [("b",), ("a",), ("c",)]))
    ) == [
        ("only_actual", None),
        ("only_expected", "c"),
    ]


@pytest.mark.parametrize("step", [1, 3000])
def test_p95_cost_is_not_interpolated(spark, step):
    calls = [
        {"call_id": n, "query_type": "rag", "in_tokens": n * step} for n in range(1, 21)
    ] * 2 + [{"call_id": 0}]
    costs_df = inference_cost(
        make_df(spark, "model_calls", calls), TokenPrices(Decimal(1), Decimal(1))
    )
    assert collect_sorted_rows(costs_df) == [
        (False, None, 1, 0, 0, 0),
        (False, "rag", 20, 10.5 * step, 20 * step, 210 * step),
        (True, None, 21, 10 * step, 19 * step, 210 * step),
    ]


def test_search_ranks_rare_terms_and_short_documents_higher(spark):
    texts = {
        "a": "Loan loan.",
        "b": "loan " + "filler " * 9,
        "c": "an UNPAID-loan",
        "d": "loans",
        "e": "123",
        "f": None,
    }
    documents_df = make_df(
        spark, "company_number STRING, doc_text STRING", texts.items()
    )
    results_df = search_accounts(documents_df, ["Unpaid loan?", "absent"])
    assert collect_sorted_rows(results_df, "position", "company_number") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
