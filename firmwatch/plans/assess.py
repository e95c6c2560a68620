"""Jobs that calibrate the rules, evaluate the extraction and train models for comparison."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from firmwatch.operators import calibration, evaluation
from firmwatch.operators.learning import insolvency, text
from firmwatch.plans.book import TableCatalog, load_risk_signals
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS
from firmwatch.session import checkpoint
from firmwatch.sources.folders import VersionedDataset

WARNING_MODEL_NAME = "warnings"
KIND_MODEL_NAME = "accounts_kind"


class RecalibrationResult(NamedTuple):
    comparison: DataFrame
    top_linked: DataFrame
    top_inflated: DataFrame


def recalibrate_network(book: TableCatalog) -> RecalibrationResult:
    """Compare the network rule versions and list outlier officers, using a single calibration profile.

    Does not modify any stored table.
    """
    book.pin("human_posts", "officer_portfolios")
    profile = checkpoint(book["calibration_profile"])
    return RecalibrationResult(
        calibration.rule_comparison(
            book["human_posts"], book["officer_portfolios"], profile
        ),
        calibration.top_linked_directors(profile),
        calibration.top_inflated_directors(profile),
    )


def evaluate_extraction(book: TableCatalog) -> bool:
    """Write the ``extraction_metrics`` report and return whether the micro-averaged metrics meet the thresholds."""
    metrics = evaluation.extraction_metrics(
        book["extracted_flags"], book["extraction_labels"]
    )
    book.replace({"extraction_metrics": metrics})
    return (
        book["extraction_metrics"]
        .filter(f"flag = '{evaluation.MICRO_AVERAGE}'")
        .first()
        .passed
    )


def train_warning_classifier(book: TableCatalog) -> DataFrame:
    """Fit and save the warning classifier, and return each document's scores with its labels."""
    examples = text.build_warning_examples(
        book["accounts_documents"], book["extraction_labels"]
    )
    model = text.fit_warning_model(examples)
    save_model(book, WARNING_MODEL_NAME, model)
    label_cases = " ".join(
        f"WHEN '{flag}' THEN {flag}_true" for flag in DISCLOSURE_EVIDENCE_COLUMNS
    )
    return text.score_warnings(model, examples).selectExpr(
        "company_number",
        "flag",
        "held_out",
        f"CASE flag {label_cases} END AS label",
        "probability",
        "predicted",
    )


def train_kind_classifier(book: TableCatalog) -> DataFrame:
    """Fit and save the accounts kind classifier, and return each document's predicted kind with its label."""
    examples = text.build_kind_examples(
        book["accounts_documents"], book["extraction_labels"]
    )
    model = text.fit_kind_model(examples)
    save_model(book, KIND_MODEL_NAME, model)
    return text.classify_kinds(model, examples).drop("doc_text")


def classify_accounts(book: TableCatalog) -> None:
    """Apply both saved text models to all stored accounts, writing ``predicted_warnings`` and ``predicted_kinds``."""
    documents = (
        book["accounts_documents"]
        .filter("doc_text <> ''")
        .select("company_number", "doc_text")
    )
    warnings = text.score_warnings(load_model(book, WARNING_MODEL_NAME), documents)
    kinds = text.classify_kinds(load_model(book, KIND_MODEL_NAME), documents)
    book.replace(
        {
            "predicted_warnings": warnings.drop("doc_text"),
            "predicted_kinds": kinds.drop("doc_text"),
        }
    )


def train_insolvency_model(book: TableCatalog) -> DataFrame:
    """Fit the insolvency model, write the ``insolvency_weights`` report and return each company's probability."""
    book.pin("human_posts")
    examples = checkpoint(
        insolvency.build_insolvency_examples(
            load_risk_signals(book),
            book["human_posts"],
            book["appointment_links"],
            book.as_of,
        )
    )
    model = insolvency.fit_insolvency_model(examples)
    book.replace(
        {"insolvency_weights": insolvency.get_feature_weights(model, examples)}
    )
    return insolvency.score_insolvency(model, examples)


def save_model(book: TableCatalog, name: str, model: PipelineModel) -> None:
    """Save ``model`` to the warehouse as the latest version of ``name``."""
    versions = _get_model_versions(book, name)
    version = versions.unused("model")
    model.save(versions.locate(version))
    versions.commit(version)


def load_model(book: TableCatalog, name: str) -> PipelineModel:
    """Load the latest saved version of a model, for scoring new documents."""
    return PipelineModel.load(_get_model_versions(book, name).latest())


def _get_model_versions(book: TableCatalog, name: str) -> VersionedDataset:
    return VersionedDataset(book.warehouse.root, f"models/{name}")
