"""Text classifiers for the three warnings and the kind of accounts, trained on hand-labelled documents.

Both models are logistic regressions on binary unigram and bigram features. All terms are hashed into a fixed
number of features, so the size of the gradients that tasks exchange is independent of corpus size, and
regularisation takes the place of feature selection. Each is a plain ``PipelineModel`` that needs only ``doc_text``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import array_literal, sql_literal, is_in, explode_rows
from firmwatch.functions.text import extract_words
from firmwatch.operators.evaluation import aggregate_company_labels
from firmwatch.operators.learning.holdout import IS_HELD_OUT
from firmwatch.operators.learning.regression import fit_without_summary
from firmwatch.policy import ACCOUNTS_KINDS, DISCLOSURE_EVIDENCE_COLUMNS
from firmwatch.session import checkpoint, run_concurrently, repartition_across_cores

NUM_HASHED_FEATURES = 2**16
REGULARISATION = 0.003

# Below 0.5, because a false negative costs more than a false positive.
WARNING_THRESHOLD = 0.35

# Weights of synthetic empty documents, one per class. They keep the fit well defined with a single class or no
# training data; with no data, the models predict "no warning" and "unknown".
_WARNING_PRIOR = (0.9, 0.1)
_KIND_PRIOR = tuple(0.6 if kind == "unknown" else 0.1 for kind in ACCOUNTS_KINDS)

_TERMS_SQL = f"""
    SELECT * EXCEPT (words),
           array_union(words, regexp_extract_all(array_join(words, ' '), '(?<![a-z])(?=([a-z]++ [a-z]++))')) AS terms
    FROM (SELECT *, {extract_words("doc_text")} AS words FROM __THIS__)"""


def build_warning_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every non-empty document with ``held_out`` and its three labels, which are null where missing."""
    return _prepare_documents(texts).join(
        aggregate_company_labels(labels), "company_number", "left"
    )


def build_kind_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every non-empty document with ``held_out`` and its kind as ``label``, null unless all labellers agree."""
    kind_labels = (
        labels.selectExpr("company_number", "lower(trim(accounts_kind_true)) AS kind")
        .filter(is_in("kind", ACCOUNTS_KINDS))
        .groupBy("company_number")
        .agg(F.expr("if(min(kind) = max(kind), min(kind), NULL) AS label"))
    )
    return _prepare_documents(texts).join(kind_labels, "company_number", "left")


def fit_warning_model(examples: DataFrame) -> PipelineModel:
    """Fit one classifier per warning on the labelled :func:`build_warning_examples` rows that aren't held out."""
    return _fit_classifiers(
        examples,
        {flag: f"int({flag}_true)" for flag in DISCLOSURE_EVIDENCE_COLUMNS},
        _WARNING_PRIOR,
    )


def fit_kind_model(examples: DataFrame) -> PipelineModel:
    """Fit an accounts-kind classifier on the labelled :func:`build_kind_examples` rows that aren't held out."""
    return _fit_classifiers(
        examples,
        {"kind": f"int(array_position({array_literal(ACCOUNTS_KINDS)}, label)) - 1"},
        _KIND_PRIOR,
    )


def score_warnings(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Return three rows per document, adding ``flag``, its ``probability`` and whether it is ``predicted``."""
    scored = model.transform(documents).withColumns(
        {
            f"{flag}_probability": vector_to_array(F.col(f"{flag}_probability"))
            for flag in DISCLOSURE_EVIDENCE_COLUMNS
        }
    )
    flag_rows = explode_rows(
        {"flag": sql_literal(flag), "probability": f"{flag}_probability[1]"}
        for flag in DISCLOSURE_EVIDENCE_COLUMNS
    )
    return scored.selectExpr(*documents.columns, flag_rows).selectExpr(
        "*", f"probability >= {sql_literal(WARNING_THRESHOLD)} AS predicted"
    )


def classify_kinds(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Add ``predicted_kind`` to each document."""
    return model.transform(documents).selectExpr(
        *documents.columns,
        f"{array_literal(ACCOUNTS_KINDS)}[int(kind_class)] AS predicted_kind",
    )


def _prepare_documents(texts: DataFrame) -> DataFrame:
    return texts.filter("doc_text <> ''").selectExpr(
        "company_number", "doc_text", f"{IS_HELD_OUT} AS held_out"
    )


def _fit_classifiers(
    examples: DataFrame, targets: Mapping[str, str], prior: tuple[float, ...]
) -> PipelineModel:
    """Fit one classifier per target; each target is a SQL expression for the class index, or null if unlabelled."""
    spark = examples.sparkSession
    tokenizer = SQLTransformer(statement=_TERMS_SQL)
    labelled = (
        examples.filter("NOT held_out")
        .selectExpr(
            "company_number",
            "doc_text",
            *(f"{expr} AS {name}" for name, expr in targets.items()),
        )
        .dropna("all", subset=list(targets))
    )
    training = tokenizer.transform(
        repartition_across_cores(labelled, "company_number")
    ).select("terms", *targets)
    vectorizer = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )

    synthetic_rows = explode_rows(
        {
            "terms": "CAST(array() AS ARRAY<STRING>)",
            **dict.fromkeys(targets, str(class_index)),
            "weight": sql_literal(weight),
        }
        for class_index, weight in enumerate(prior)
    )
    weighted = training.selectExpr("*", "1D AS weight").unionByName(
        spark.sql(f"SELECT {synthetic_rows}")
    )
    vectors = checkpoint(vectorizer.transform(weighted).drop("terms").hint("rebalance"))
    classifiers = run_concurrently(
        spark, [partial(_fit_target, vectors, name) for name in targets]
    )
    return PipelineModel([tokenizer, vectorizer, *classifiers])


def _fit_target(vectors: DataFrame, target: str) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        labelCol=target,
        weightCol="weight",
        predictionCol=f"{target}_class",
        probabilityCol=f"{target}_probability",
        rawPredictionCol=f"{target}_margin",
        regParam=REGULARISATION,
        # Standardising would weaken the penalty on rare terms, such as names, and let them overfit noisy labels.
        standardization=False,
        tol=1e-3,
    )
    return fit_without_summary(estimator, vectors.filter(f"{target} IS NOT NULL"))
