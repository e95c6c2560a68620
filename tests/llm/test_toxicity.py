import numpy as np
import pytest

from firmwatch.llm import queries
from firmwatch.llm.fitting import SparseRows, sample_labelled_documents
from firmwatch.llm.toxicity import train_severity_model, with_severity
from tests.llm.support import make_documents_df, make_random_text
from tests.support import make_df, collect_sorted_rows

GRADES_SCHEMA = "doc_id BIGINT, grade INT"

# Synthetic placeholders for insults of increasing severity.
INSULTS_BY_GRADE = {0: "", 1: "Mildly", 2: "harshly", 5: "VICIOUSLY!"}


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, [0, 0, 0, 1, 1, 2, 5][doc_id % 7]) for doc_id in range(1400)]
    texts = [
        (doc_id, f"{make_random_text(doc_id, 20, 'abc')} {INSULTS_BY_GRADE[grade]}")
        for doc_id, grade in grades
    ]
    edge_case_grades = [(None, 1), (3, None), (4, 1), (99_999, 2), (2000, 0)]
    return train_severity_model(
        make_documents_df(spark, [*texts, texts[5], (2000, None)]),
        make_df(spark, GRADES_SCHEMA, grades + edge_case_grades),
    )


def test_ordinal_model_predicts_every_grade(spark, model):
    unseen_docs = [
        (grade, f"{insult} {make_random_text(-1 - grade, 25, 'abc')}")
        for grade, insult in INSULTS_BY_GRADE.items()
    ]
    rows = (
        with_severity(make_documents_df(spark, unseen_docs), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert [(row.grade, row.toxic) for row in rows] == [
        (0, False),
        (1, True),
        (2, True),
        (5, True),
    ]
    for row in rows:
        assert (
            sum(row.grade_probabilities) == pytest.approx(1)
            and min(row.grade_probabilities) >= 0
        )
        assert row.severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )
        assert row.severity == pytest.approx(row.doc_id, abs=0.5)


def test_scores_null_empty_duplicate_and_long_documents(spark, model):
    rows = [
        (None, "harshly"),
        (1, None),
        (2, ""),
        (3, "mildly"),
        (3, "mildly"),
        (4, make_random_text(1, 200_000) + " harshly"),
    ]
    scored_df = with_severity(make_documents_df(spark, rows), model)
    assert collect_sorted_rows(scored_df, "doc_id", "grade") == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 2),
    ]
    assert with_severity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "grades, expected", [([], (0.0, False)), ([(1, 2)], (2.0, True))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, grades, expected):
    documents_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    scored_df = with_severity(
        documents_df,
        train_severity_model(documents_df, make_df(spark, GRADES_SCHEMA, grades)),
    )
    assert collect_sorted_rows(scored_df, "severity", "toxic") == [expected] * 2


def test_training_on_null_texts_predicts_base_rate(spark):
    documents_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(4)])
    model = train_severity_model(
        documents_df, make_df(spark, GRADES_SCHEMA, [(0, 0), (1, 0), (2, 0), (3, 1)])
    )
    assert with_severity(documents_df, model).first().severity == pytest.approx(0.25)


def test_sample_respects_size_limits_and_keeps_minority_class(spark):
    def extract_empty_features(texts):
        return SparseRows(
            np.zeros(len(texts) + 1, int), np.empty(0, int), np.empty(0, np.float32)
        )

    documents_df = make_documents_df(
        spark, [(doc_id, "ten bytes.") for doc_id in range(1000)]
    )
    labels_df = make_df(
        spark,
        "doc_id BIGINT, label INT",
        [(doc_id, int(doc_id < 10)) for doc_id in range(1000)],
    )
    sample = sample_labelled_documents(
        documents_df, labels_df, extract_empty_features, max_rows=100, max_bytes=10**6
    )
    assert (np.bincount(sample.targets).tolist(), sample.class_sizes.tolist()) == (
        [90, 10],
        [990, 10],
    )
    assert (
        len(
            sample_labelled_documents(
                documents_df,
                labels_df,
                extract_empty_features,
                max_rows=100,
                max_bytes=255,
            ).rows
        )
        == 25
    )


def test_holdout_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents_df = queries.read_table(spark, data_dir, "documents")
    grades_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    scored_df = with_severity(
        documents_df,
        train_severity_model(documents_df, grades_df.filter("doc_id % 5 <> 0")),
    ).select("doc_id", "toxic")
    holdout_df = scored_df.join(grades_df.filter("doc_id % 5 = 0"), "doc_id")
    counts_df = holdout_df.selectExpr(
        "count_if(toxic AND grade = 1)", "count_if(toxic)", "sum(grade)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.97 * predicted_positives
    )
