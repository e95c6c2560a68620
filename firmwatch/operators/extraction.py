"""Parse a document model's raw replies into one row of disclosure flags per company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.payloads import parse_object
from firmwatch.functions.sql import evaluate_once
from firmwatch.functions.text import strip_chars
from firmwatch.functions.values import parse_boolean
from firmwatch.operators.merge import deduplicate_by_max
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS

# The three flag columns, each followed by its evidence column, then the accounts kind.
FINDING_COLUMNS = [
    *(column for pair in DISCLOSURE_EVIDENCE_COLUMNS.items() for column in pair),
    "accounts_kind",
]

_REPLY_FIELDS = ", ".join(
    [
        *(f"{flag} MAP<STRING, STRING>" for flag in DISCLOSURE_EVIDENCE_COLUMNS),
        "accounts_kind STRING",
    ]
)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each ``response`` and add its ``outcome``. If ``accepted``, the findings are populated and ``response`` is nulled.

    The other outcomes are ``no_reply``, ``bad_json`` and ``missing_field``. Code fences are stripped before parsing.
    """
    stripped_response = strip_chars("replace(replace(response, '```json'), '```')")
    has_required_fields = " AND ".join(
        f"map_contains_key(reply.{flag}, '{key}')"
        for flag in DISCLOSURE_EVIDENCE_COLUMNS
        for key in ("present", "evidence")
    )
    finding_exprs = {"accounts_kind": "coalesce(reply.accounts_kind, 'unknown')"}
    for flag, evidence_col in DISCLOSURE_EVIDENCE_COLUMNS.items():
        finding_exprs[flag] = parse_boolean(f"reply.{flag}['present']")
        finding_exprs[evidence_col] = f"reply.{flag}['evidence']"
    outcome_expr = f"""CASE
        WHEN bare IS NULL THEN 'no_reply'
        WHEN reply IS NULL THEN 'bad_json'
        WHEN {has_required_fields} THEN 'accepted'
        ELSE 'missing_field'
    END"""
    return (
        replies.withColumn("bare", F.expr(stripped_response))
        .withColumn("reply", F.expr(evaluate_once(parse_object("bare", _REPLY_FIELDS))))
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            *(name for name in replies.columns if name != "response"),
            "outcome",
            "if(outcome = 'accepted', NULL, response) AS response",
            *(
                f"if(outcome = 'accepted', {finding_exprs[name]}, NULL) AS {name}"
                for name in FINDING_COLUMNS
            ),
        )
    )


def parse_extraction_replies(calls: DataFrame) -> DataFrame:
    """Parse the replies to the extraction calls in the model log. Duplicate calls are not removed."""
    return parse_replies(
        calls.filter("query_type = 'extraction'").drop(
            "query_type", "in_tokens", "out_tokens"
        )
    )


def parse_extractions(calls: DataFrame) -> DataFrame:
    """Return one row per extraction call, with its parse outcome and findings."""
    replies = parse_extraction_replies(calls)
    return replies.select(
        "call_id", "company_number", "prompt_version", "outcome", *FINDING_COLUMNS
    ).distinct()


def get_latest_accepted(replies: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the latest accepted reply per key, ignoring any later rejected replies."""
    accepted = replies.filter("outcome = 'accepted'").drop("outcome", "response")
    return deduplicate_by_max(accepted, key_columns, ["called_at", "call_id"])


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Return the distinct rejected replies, with their raw text and rejection reason."""
    return (
        replies.filter("outcome <> 'accepted'")
        .select("call_id", "company_number", "outcome", "response")
        .distinct()
    )


def extracted_flags(replies: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the findings from the latest accepted reply for each company in ``companies`` that has one."""
    return (
        get_latest_accepted(replies.drop("prompt_version"), ["company_number"])
        .join(companies, "company_number", "left_semi")
        .selectExpr(
            "company_number", *FINDING_COLUMNS, "model", "called_at AS extracted_at"
        )
    )
