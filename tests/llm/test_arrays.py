import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firmwatch.llm.arrays import slice_by_size, rebatch_by_key
from firmwatch.llm.frames import checkpoint_and_cleanup, sanitize_text
from firmwatch.llm.words import ALPHANUMERIC, NON_SPACE, hash_words
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé0 \t\n\x00\xa0,", max_size=30), min_size=1, max_size=8),
    st.booleans(),
)
def test_hashes_are_equal_iff_normalized_words_are_equal(texts, alphanumeric):
    pattern = rb"[0-9a-z\x80-\xff]+" if alphanumeric else rb"[^\x20\x09-\x0d]+"
    words_per_text = [re.findall(pattern, text.encode().lower()) for text in texts]
    hashes, offsets = hash_words(
        pa.array(["skipped", *texts])[1:], ALPHANUMERIC if alphanumeric else NON_SPACE
    )
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, "int64")})
        for keys in ([1, 2], [2], [], [2, 3], [4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4],
    ]


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    # The 0xFF byte is synthetic test input that makes the string invalid UTF-8.
    texts = spark.sql(
        "SELECT CAST(col AS STRING) AS text FROM explode(array(X'61FF', NULL))"
    )
    assert collect_sorted_rows(texts.select(sanitize_text())) == [("",), ("a\ufffd",)]


def test_checkpoint_leaves_session_conf_unchanged(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    counts = checkpoint_and_cleanup(
        session.range(9).selectExpr("id % 2 AS key").groupBy("key").count()
    )
    assert collect_sorted_rows(counts) == [(0, 5), (1, 4)]
    assert session.conf.get(conf_key) == "false"
