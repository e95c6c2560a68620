from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from firmwatch.llm.token_store import read_documents
from tests.llm.support import make_documents_df, make_random_text
from tests.support import make_arrow_table, collect_sorted_rows

PASSAGE = make_random_text(999, 20, "abcde")


@pytest.fixture
def inputs(tmp_path) -> str:
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", [(1, PASSAGE)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, inputs):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    sources = ("first", "second", "third", "third")
    clean_rows = [
        (
            doc_id,
            make_random_text(doc_id, 60, alphabets[lang]),
            lang,
            sources[doc_id % 4],
        )
        for doc_id, lang in enumerate(list(alphabets) * 20)
    ]
    edge_case_rows = [
        clean_rows[0],
        (None, make_random_text(50, 60, "abcde")),
        (100, None),
        (101, "1234 !", "aa"),
        (102, clean_rows[1][1] + " wxyz"),
        (103, f"{make_random_text(51, 60, 'abcde')} {PASSAGE}"),
    ]
    docs, ids_by_stage = make_documents_df(spark, clean_rows + edge_case_rows), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, inputs).write.parquet(f"{inputs}/{name}")
        docs = spark.read.parquet(f"{inputs}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage[:3] == [
        [None, 0, *range(40), 102, 103],
        [*range(40), 103],
        list(range(40)),
    ]
    assert [
        sum(sources[doc_id % 4] == source for doc_id in ids_by_stage[3])
        for source in sources[:3]
    ] == [25, 10, 5]
    assert (
        ids_by_stage[4] == ids_by_stage[3]
        and read_documents(spark, docs.first().store).count() == 40
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_returns_no_rows_for_empty_input(spark, inputs, stage):
    assert stage(spark, make_documents_df(spark, []), inputs).count() == 0


def test_long_document_is_not_truncated(spark, inputs):
    make_documents_df(spark, [(1, "the " * 200_000 + "end"), (2, "")]).write.parquet(
        f"{inputs}/documents.parquet"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, inputs), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 200_002)]


def test_output_token_offsets_are_contiguous(spark, data_root):
    starts, sizes = zip(
        *collect_sorted_rows(
            corpus_pipeline.run(spark, str(data_root / "sf0.001")), "start", "n_tokens"
        )
    )
    assert len(starts) > 100 and list(starts) == list(accumulate(sizes, initial=0))[:-1]
