"""Evaluate the ML models on held-out companies."""

import numpy as np
import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from firmwatch.operators.learning import insolvency, text
from firmwatch.operators.learning.segments import segment_directors
from firmwatch.plans import assess
from firmwatch.plans.book import load_risk_signals
from firmwatch.queries import learning
from firmwatch.queries.settings import create_book
from tests.support import (
    AS_OF,
    LINKS_SCHEMA,
    make_enrichment_row,
    make_df,
    make_officer_appointment,
    make_raw_company,
    collect_sorted_rows,
)

FEATURE_COLUMNS = ["log_companies", "insolvent_share", "dissolved_share"]


def observe_a_metric(spark):
    observation = Observation()
    spark.range(1).observe(observation, F.expr("count(*) AS rows")).collect()
    assert observation.get == {"rows": 1}


def test_warning_classifier_meets_quality_thresholds_and_scores_identically_after_reload(
    spark, data_root
):
    book = create_book(spark, str(data_root / "sf0.1"))
    scores = assess.train_warning_classifier(book).toPandas()
    holdout = scores[scores.held_out & scores.label.notna()].astype({"label": bool})
    true_positives = (holdout.label & holdout.predicted).sum()
    assert true_positives / holdout.label.sum() >= 0.85
    assert true_positives / holdout.predicted.sum() >= 0.70
    assert scores.probability.between(0, 1).all()
    assert len(scores) == 3 * book["accounts_documents"].where("doc_text <> ''").count()

    company_number = scores.company_number[0]
    documents_df = (
        book["accounts_documents"]
        .where(f"company_number = '{company_number}'")
        .select("doc_text")
    )
    rescored_df = text.score_warnings(
        assess.load_model(book, assess.WARNING_MODEL_NAME), documents_df
    )
    original_scores = scores[scores.company_number == company_number]
    assert collect_sorted_rows(rescored_df, "flag", "probability") == sorted(
        zip(original_scores.flag, original_scores.probability)
    )


def test_warning_scoring_works_in_session_with_observed_metrics(site):
    # The accounts texts are synthetic test data.
    texts = {"1": "grave doubt", "2": "all is well"}
    site.land(
        "accounts_documents",
        [
            {"company_number": key, "doc_text": doc_text}
            for key, doc_text in texts.items()
        ],
    )
    site.land(
        "extraction_labels", [("1", True, True, True), ("2", False, False, False)]
    )
    observe_a_metric(site.spark)
    scores_df = assess.train_warning_classifier(site.book())
    assert (
        collect_sorted_rows(scores_df, "company_number", "predicted")
        == [("1", True)] * 3 + [("2", False)] * 3
    )


def test_kind_classifier_meets_accuracy_threshold(spark, data_root):
    predictions = learning.accounts_kind_classifier(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    holdout = predictions[predictions.held_out & predictions.label.notna()]
    assert (holdout.label == holdout.predicted_kind).mean() >= 0.85


def test_holdout_labels_do_not_leak_into_saved_models(site):
    # Company "6" hashes into the holdout set; "1" is in the training set but has no usable label.
    texts = {"6": "dormant", "1": "dormant", "2": "123"}
    site.land(
        "accounts_documents",
        [
            {"company_number": key, "doc_text": doc_text}
            for key, doc_text in texts.items()
        ],
    )
    site.land(
        "extraction_labels",
        [
            ("6", True, True, True, " Dormant "),
            ("1", None, None, None, "micro"),
            ("1", None, None, None, "full"),
        ],
    )
    assess.train_warning_classifier(site.book())
    assert collect_sorted_rows(assess.train_kind_classifier(site.book())) == [
        ("1", False, None, "unknown"),
        ("2", False, None, "unknown"),
        ("6", True, "dormant", "unknown"),
    ]
    assess.classify_accounts(site.book())
    assert (
        collect_sorted_rows(site.book()["predicted_warnings"], "predicted")
        == [(False,)] * 9
    )
    assert (
        collect_sorted_rows(site.book()["predicted_kinds"], "predicted_kind")
        == [("unknown",)] * 3
    )


def test_insolvency_model_meets_auc_and_calibration_thresholds(spark, data_root):
    book = create_book(spark, str(data_root / "sf0.1"))
    scores = assess.train_insolvency_model(book).toPandas()
    holdout = scores[scores.held_out]
    positives = holdout.label.sum()
    negatives = (~holdout.label).sum()
    roc_auc = (
        holdout.probability.rank()[holdout.label].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.65
    assert abs(holdout.probability.mean() - holdout.label.mean()) <= 0.05
    assert (
        dict(collect_sorted_rows(book["insolvency_weights"], "input", "weight"))[
            "other_insolvent_share"
        ]
        > 0
    )


def test_insolvency_scoring_works_in_session_with_observed_metrics(site):
    for key, due_date, is_insolvent in (
        ("1", "1/1/2020", True),
        ("2", "1/1/2027", False),
    ):
        site.land(
            "companies_raw", [make_raw_company(key, accounts_nextduedate=due_date)]
        )
        site.land(
            "company_enrichment",
            [
                make_enrichment_row(
                    key,
                    {"has_insolvency_history": is_insolvent},
                    [make_officer_appointment(key)],
                )
            ],
        )
    observe_a_metric(site.spark)
    scores_df = assess.train_insolvency_model(site.book()).selectExpr(
        "company_number", "label", "probability > 0.5"
    )
    assert collect_sorted_rows(scores_df) == [("1", True, True), ("2", False, False)]
    assert (
        dict(collect_sorted_rows(site.book()["insolvency_weights"], "input", "weight"))[
            "log_days_accounts_late"
        ]
        > 0
    )


def test_insolvency_features_have_no_target_leakage(site):
    outcomes = {
        "sound": ("Active", "active", False),
        "failed": ("Liquidation", "liquidation", True),
    }
    links = []
    for key, (register_status, live_status, is_insolvent) in outcomes.items():
        site.land(
            "companies_raw",
            [
                make_raw_company(
                    key, companystatus=register_status, accounts_nextduedate="1/1/2026"
                )
            ],
        )
        site.land(
            "company_enrichment",
            [
                make_enrichment_row(
                    key,
                    {
                        "company_status": live_status,
                        "has_insolvency_history": is_insolvent,
                    },
                    [make_officer_appointment(key)],
                )
            ],
        )
        links += [(key, key, live_status), (key, "elsewhere", "liquidation")]
    book = site.book()
    examples_df = insolvency.build_insolvency_examples(
        load_risk_signals(book),
        book["officers"],
        make_df(site.spark, LINKS_SCHEMA, links),
        AS_OF,
    )
    insolvent_row, solvent_row = collect_sorted_rows(examples_df.drop("held_out"))
    assert (insolvent_row[1], solvent_row[1]) == (True, False)
    assert insolvent_row[2:] == solvent_row[2:]


def test_segments_are_compact_and_converged(spark, data_root):
    officers = learning.director_segments(spark, str(data_root / "sf0.1")).toPandas()
    points = officers[FEATURE_COLUMNS]
    centroids = officers.groupby("segment")[FEATURE_COLUMNS].mean()
    distances = pd.DataFrame(
        {
            segment: ((points - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assigned_distances = distances.to_numpy()[
        np.arange(len(officers)), officers.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        assigned_distances.sum()
        <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


def test_segment_count_is_capped_by_distinct_points(spark):
    schema = "officer_id STRING, total_companies BIGINT, insolvent_companies BIGINT, dissolved_companies BIGINT"
    directors_df = make_df(
        spark, schema, [("a", 1, 0, 0), ("b", 1, 0, 0), ("c", 10, 5, 0), ("d", 0, 0, 0)]
    )
    segments = dict(
        collect_sorted_rows(segment_directors(directors_df), "officer_id", "segment")
    )
    assert segments.keys() == {"a", "b", "c"}
    assert segments["a"] == segments["b"] != segments["c"]
    assert (
        collect_sorted_rows(
            segment_directors(directors_df.where("total_companies = 0"))
        )
        == []
    )
