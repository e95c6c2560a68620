import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmwatch.llm import language, queries
from firmwatch.llm.language import fit_temperature, train_language_model, with_language
from tests.llm.support import make_documents_df, make_random_text, read_table_rows
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcdeo", "bb": "defghi", "ru": "абвгде"}


@pytest.fixture(scope="module")
def model(spark):
    langs = list(ALPHABETS) * 60
    rows = [
        (doc_id, make_random_text(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    edge_case_rows = [rows[0], (None, "abc", "aa"), (900, None, "bb"), (901, "x", None)]
    return train_language_model(make_documents_df(spark, rows + edge_case_rows))


def test_edge_case_rows_get_a_language_or_undetermined(spark, model):
    mixed_text = (
        make_random_text(1, 2_000, "abcdeo")
        + " "
        + make_random_text(2, 150_000, "fghi")
    )
    rows = [
        (None, "ГДЕ ЕДА"),
        (1, None),
        (2, ""),
        (3, "12 + 3 → ½"),
        (4, "abba"),
        (4, "abba"),
        (5, mixed_text),
    ]
    predictions = collect_sorted_rows(
        with_language(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [
        "ru",
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 < score <= 1
        for _, lang, score in predictions
    )
    assert with_language(make_documents_df(spark, []), model).count() == 0


def test_regularization_prunes_some_observed_features(model):
    assert 0 < len(model.features) < np.count_nonzero(model.idf < model.idf.max())


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_trains_on_unlabeled_or_single_language_corpus(spark, lang, expected):
    corpus = make_documents_df(spark, [(1, "some words", lang)])
    assert collect_sorted_rows(
        with_language(corpus, train_language_model(corpus)), "lang_pred", "score"
    ) == [expected]


def test_char_ngrams_are_counted_per_text():
    counts = language._count_char_ngrams(pa.array(["Abab, éa", "", "b"]))
    for row, padded in enumerate([" abab éa ", " ", " b "]):
        ngrams = Counter(
            padded[i : i + width]
            for width in (1, 2, 3)
            for i in range(len(padded) - width + 1)
        )
        assert sorted(
            counts.values[counts.offsets[row] : counts.offsets[row + 1]]
        ) == sorted(ngrams.values())


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    one_hot_labels = np.eye(3)[(logits + rng.gumbel(size=logits.shape)).argmax(axis=1)]
    assert fit_temperature(4 * logits, one_hot_labels) == pytest.approx(4, rel=0.1)


def test_predicts_held_out_rows_without_label_leakage(spark, data_root, tmp_path):
    rows = read_table_rows(data_root / "sf0.01", "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(rows)
        and {row.doc_id for row in predictions if row.held_out} == held_out.keys()
    )
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
