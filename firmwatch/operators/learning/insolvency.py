"""Predict which companies have an insolvency record from their other signals, to validate the rule-based score."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal, is_in, explode_rows
from firmwatch.operators.learning.holdout import IS_HELD_OUT
from firmwatch.operators.learning.regression import fit_without_summary
from firmwatch.operators.network import (
    IS_LINK_DISSOLVED,
    IS_LINK_INSOLVENT,
    join_serving_officers,
)
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS, RULES_BY_NAME, WATCHED_SECTORS
from firmwatch.session import checkpoint

REGULARISATION = 0.001

_NON_FEATURE_COLUMNS = ["company_number", "held_out", "label"]


def build_insolvency_examples(
    signals: DataFrame, officers: DataFrame, links: DataFrame, as_of: date
) -> DataFrame:
    """Return every enriched company with ``held_out``, its ``label`` and the model's numeric features.

    The features avoid label leakage. Lateness is measured from the due dates, since the register's
    overdue flags depend on the status, and officer histories exclude the company itself.
    """

    def log_days_since(date_expr: str) -> str:
        return f"ln(1 + greatest(datediff({sql_literal(as_of)}, {date_expr}), 0))"

    feature_exprs = {
        "log_age": log_days_since("coalesce(date_of_creation, incorporation_date)"),
        "watched_sector": is_in("sic_code", WATCHED_SECTORS),
        "log_days_accounts_late": log_days_since(
            "coalesce(accounts_due_on, accounts_next_due)"
        ),
        "log_days_confirmation_late": log_days_since(
            "coalesce(conf_stmt_due, conf_stmt_next_due)"
        ),
        "accounts_overdue": "live_accounts_overdue",
        "confirmation_overdue": "live_conf_stmt_overdue",
        "log_officer_changes": "ln(1 + recent_officer_changes)",
        **{flag: flag for flag in DISCLOSURE_EVIDENCE_COLUMNS},
        "log_other_companies": "ln(1 + other_linked)",
        "other_insolvent_share": "other_insolvent / (1 + other_linked)",
        "other_dissolved_share": "other_dissolved / (1 + other_linked)",
    }
    return (
        signals.filter("is_enriched")
        .join(_aggregate_other_company_links(officers, links), "company_number", "left")
        .selectExpr(
            "company_number",
            f"{IS_HELD_OUT} AS held_out",
            f"coalesce({RULES_BY_NAME['f_insolvency_history'].fires}, false) AS label",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in feature_exprs.items()
            ),
        )
    )


def fit_insolvency_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the examples that aren't held out.

    One synthetic row per class, with all features zero, keeps the fit well defined when a class is missing.
    """
    feature_columns = _get_feature_columns(examples)
    synthetic_rows = explode_rows(
        {"label": label, **dict.fromkeys(feature_columns, "0D")}
        for label in ("false", "true")
    )
    train_split = examples.filter("NOT held_out").select("label", *feature_columns)
    training = train_split.union(examples.sparkSession.sql(f"SELECT {synthetic_rows}"))
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    estimator = LogisticRegression(
        labelCol="target", probabilityCol="chances", regParam=REGULARISATION, tol=1e-4
    )
    classifier = fit_without_summary(
        estimator,
        assembler.transform(training).selectExpr("features", "int(label) AS target"),
    )
    return PipelineModel([assembler, classifier])


def score_insolvency(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict each example's ``probability`` of having an insolvency record."""
    return model.transform(examples).select(
        *_NON_FEATURE_COLUMNS, vector_to_array(F.col("chances"))[1].alias("probability")
    )


def get_feature_weights(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each feature's ``coefficient`` and ``weight``, the change in log-odds per standard deviation."""
    feature_columns = _get_feature_columns(examples)
    stddevs = examples.filter("NOT held_out").selectExpr(
        *(f"stddev_pop({name}) AS {name}" for name in feature_columns)
    )
    weight_rows = explode_rows(
        {
            "input": sql_literal(name),
            "coefficient": sql_literal(coef),
            "weight": f"{sql_literal(coef)} * {name}",
        }
        for name, coef in zip(
            feature_columns,
            model.stages[-1].coefficients.toArray().tolist(),
            strict=True,
        )
    )
    return stddevs.selectExpr(weight_rows)


def _get_feature_columns(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name not in _NON_FEATURE_COLUMNS]


def _aggregate_other_company_links(officers: DataFrame, links: DataFrame) -> DataFrame:
    """Sum the link counts of each company's serving officers, excluding their links to the company itself."""
    conditions = {
        "linked": "true",
        "insolvent": IS_LINK_INSOLVENT,
        "dissolved": IS_LINK_DISSOLVED,
    }
    link_flags = checkpoint(
        links.filter("linked_company_number IS NOT NULL")
        .groupBy("officer_id", F.expr("linked_company_number AS company_number"))
        .agg(
            *(
                F.expr(f"max(if({condition}, 1, 0)) AS {flag}")
                for flag, condition in conditions.items()
            )
        )
    )
    officer_totals = link_flags.groupBy("officer_id").agg(
        *(F.expr(f"sum({flag}) AS all_{flag}") for flag in conditions)
    )
    return (
        join_serving_officers(officers, officer_totals)
        .join(link_flags, ["officer_id", "company_number"], "left")
        .groupBy("company_number")
        .agg(
            *(
                F.expr(f"sum(all_{flag} - coalesce({flag}, 0)) AS other_{flag}")
                for flag in conditions
            )
        )
    )
