"""Evaluate extracted flags against labels, across prompt versions and against the source text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal, is_in, explode_rows
from firmwatch.functions.text import normalize_alphanumeric
from firmwatch.operators.extraction import get_latest_accepted
from firmwatch.operators.shares import count_companies
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS, MIN_PRECISION, MIN_RECALL

# Name of the row that micro-averages the three flags.
MICRO_AVERAGE = "micro"

# Each cell of the confusion matrix, as (prediction, label).
_CONFUSION_MATRIX_CELLS = {
    "tp": ("true", "true"),
    "fp": ("true", "false"),
    "fn": ("false", "true"),
    "tn": ("false", "false"),
}


def aggregate_company_labels(labels: DataFrame) -> DataFrame:
    """Aggregate labels to one row per company. A flag is true if any annotator marked it true, and null if unlabelled."""
    return (
        labels.filter("company_number IS NOT NULL")
        .groupBy("company_number")
        .agg(
            *(
                F.expr(f"bool_or({flag}_true) AS {flag}_true")
                for flag in DISCLOSURE_EVIDENCE_COLUMNS
            )
        )
    )


def extraction_metrics(
    predictions: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
    min_recall: float = MIN_RECALL,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Compute per-flag and micro-averaged confusion counts, precision, recall and F1, and check the thresholds.

    Returns four rows in total, or four per group when ``by`` columns are given.
    """
    count_exprs = (
        f"count_if(coalesce({flag}, false) = {predicted} AND {flag}_true = {actual}) AS {flag}_{cell}"
        for flag in DISCLOSURE_EVIDENCE_COLUMNS
        for cell, (predicted, actual) in _CONFUSION_MATRIX_CELLS.items()
    )
    confusion_counts = (
        predictions.join(aggregate_company_labels(labels), "company_number")
        .groupBy(*by)
        .agg(*map(F.expr, count_exprs))
    )
    flag_groups = {
        **{flag: [flag] for flag in DISCLOSURE_EVIDENCE_COLUMNS},
        MICRO_AVERAGE: list(DISCLOSURE_EVIDENCE_COLUMNS),
    }
    confusion_matrix_expr = explode_rows(
        {
            "flag": sql_literal(name),
            **{
                cell: " + ".join(f"{flag}_{cell}" for flag in flags)
                for cell in _CONFUSION_MATRIX_CELLS
            },
        }
        for name, flags in flag_groups.items()
    )
    return confusion_counts.selectExpr(*by, confusion_matrix_expr).selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        f"recall >= {sql_literal(min_recall)} AND precision >= {sql_literal(min_precision)} AS passed",
    )


def extraction_flag_rates(
    extractions: DataFrame, by: Sequence[str] = (), subset: str | None = None
) -> DataFrame:
    """Compute the count and rate of flagged companies for each flag, overall or grouped by the ``by`` columns.

    ``subset`` names a boolean column; companies for which it is true are also counted separately.
    """
    agg_exprs = [
        "count_if(fired) AS flagged",
        "count_if(fired) / count(*) AS flag_rate",
    ]
    if subset:
        agg_exprs += [
            f"count_if({subset}) AS {subset}_companies",
            f"count_if({subset} AND fired) AS {subset}_flagged",
        ]
    flags = extractions.selectExpr(
        "*",
        explode_rows(
            {"flag": sql_literal(flag), "fired": flag}
            for flag in DISCLOSURE_EVIDENCE_COLUMNS
        ),
    )
    return count_companies(flags, [*by, "flag"], *agg_exprs)


def get_latest_flags_by_prompt(replies: DataFrame) -> DataFrame:
    """Return the flags from the latest accepted reply per company and prompt version."""
    key_columns = ["company_number", "prompt_version"]
    return get_latest_accepted(
        replies.dropna(subset=key_columns).select(
            *key_columns,
            "called_at",
            "call_id",
            "outcome",
            *DISCLOSURE_EVIDENCE_COLUMNS,
        ),
        key_columns,
    )


def prompt_comparison(
    replies: DataFrame, prompt_versions: tuple[str, str] = ("v1", "v2")
) -> DataFrame:
    """Compute flag rates per prompt version, overall and for companies extracted with both ``prompt_versions``."""
    is_paired = f"count_if({is_in('prompt_version', prompt_versions)}) OVER (PARTITION BY company_number) = 2"
    latest_flags = get_latest_flags_by_prompt(replies).withColumn(
        "paired", F.expr(is_paired)
    )
    return extraction_flag_rates(latest_flags, by=["prompt_version"], subset="paired")


def evidence_grounding(extractions: DataFrame, texts: DataFrame) -> DataFrame:
    """Check whether each raised flag's evidence occurs in the accounts text, ignoring case, spacing and punctuation."""
    unpivot_expr = explode_rows(
        {"fired": flag, "flag": sql_literal(flag), "evidence": evidence_col}
        for flag, evidence_col in DISCLOSURE_EVIDENCE_COLUMNS.items()
    )
    return (
        extractions.selectExpr("company_number", unpivot_expr)
        .filter("fired")
        .join(texts.select("company_number", "doc_text"), "company_number", "left")
        .selectExpr(
            "*",
            f"{normalize_alphanumeric('evidence')} AS quote",
            f"{normalize_alphanumeric('doc_text')} AS source",
        )
        .selectExpr(
            "company_number",
            "flag",
            "evidence",
            """CASE
                WHEN quote = '' THEN 'no_evidence'
                WHEN source = '' THEN 'no_text'
                WHEN contains(source, quote) THEN 'found'
                ELSE 'not_found'
            END AS verdict""",
        )
    )
