import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from firmwatch.llm import direct_codes, queries
from firmwatch.llm.token_counts import count_tokens
from firmwatch.llm.token_store import read_documents, lookup_tokens, write_token_store
from firmwatch.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_random_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows

TOKENIZERS = (queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER)

# Synthetic fragments chosen to exercise token merging, normalization and splitting when concatenated.
FRAGMENTS = [
    *"  \n\n\t\r\xa0 \x1c\x00,.!?'<|19aZséàΣİ中。😀̣́가",
    *("'re", "'ll", "the", " and", "...", "<|endoftext|>", "<|startoftext|>"),
]


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoder(spark, request):
    return Encoder(spark, resolve_tokenizer_path(request.param))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.ids(pa.array(texts))
    assert (
        encoder.by_word
        and [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        == expected
    )
    assert encoder.counts(pa.array(texts)).tolist() == [
        len(doc_tokens) for doc_tokens in expected
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = tokenizer.encode("one, two\nthree").ids
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "other.json"))
    assert (
        Encoder(spark, str(tmp_path / "other.json"))
        .ids(pa.array(["one, two\nthree"]))[0]
        .tolist()
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_counts_match_full_text_counts_for_any_chunk_boundary(spark, name):
    rng = np.random.default_rng(1)
    texts = [
        "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=600))
        for _ in range(300)
    ]
    counts = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=70,
    )
    actual = collect_sorted_rows(counts, "doc_id", "n_tokens", "n_chunks")
    assert [row[1] for row in actual] == [
        len(ids) for ids in get_reference_token_ids(name, texts)
    ]
    assert sum(row[2] > 3 for row in actual) > 100


def test_chunk_overlaps_expand_until_they_contain_a_boundary(spark):
    texts = [
        make_random_text(1, 3000),
        f"{make_random_text(1, 1500)} {'ab' * 600} {make_random_text(2, 1400)}",
        "x" * 3000,
    ]
    name = queries.COUNTING_TOKENIZER
    counts = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(name),
        chunk_chars=600,
        overlap_chars=120,
    )
    plain, with_long_word, only_long_word = actual = collect_sorted_rows(
        counts, "doc_id", "n_tokens", "n_chunks"
    )
    assert [row[1] for row in actual] == [
        len(ids) for ids in get_reference_token_ids(name, texts)
    ]
    assert plain[2] > 40 > with_long_word[2] and only_long_word[2] == 1


def test_counts_tokens_in_edge_case_rows(spark):
    long_text = make_random_text(3, 40_000)
    other_text = make_random_text(4, 5_000)
    rows = [
        (None, "né"),
        (None, other_text),
        (1, None),
        (2, ""),
        (3, " " * 40_000),
        (4, long_text),
        (4, long_text),
        (4, other_text),
    ]
    ids = get_reference_token_ids(
        queries.COUNTING_TOKENIZER, [text for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(doc_tokens))
        for (doc_id, text), doc_tokens in zip(rows, ids)
    ]
    tokenizer_path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, rows), tokenizer_path).drop("n_chunks")
    ) == sort_rows(expected)
    assert count_tokens(make_documents_df(spark, []), tokenizer_path).count() == 0


def test_corpus_token_counts_match_reference_tokenizer(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01", "documents")
    ids = get_reference_token_ids(
        queries.COUNTING_TOKENIZER, [row["text"] for row in rows]
    )
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(doc_tokens),
            len(doc_tokens) > 2048,
        )
        for row, doc_tokens in zip(rows, ids)
    ]
    assert collect_sorted_rows(
        queries.document_token_counts(spark, str(data_root / "sf0.01")).drop("n_chunks")
    ) == sorted(expected)


@settings(deadline=None)
@given(
    st.integers(0, 2000),
    st.integers(0, 32),
    st.sampled_from([direct_codes.WIDTHS, (2, 1, 8, 1, 4, 8, 8)]),
)
def test_direct_codes_support_random_access_and_range_decoding(count, bits, widths):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    levels = direct_codes.encode(values, widths)
    indices, (start, stop) = rng.permutation(count), sorted(
        rng.integers(count + 1, size=2).tolist()
    )
    assert direct_codes.take(levels, indices).tolist() == values[indices].tolist()
    assert (
        direct_codes.decode_range(levels, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_direct_codes_use_higher_levels_only_for_large_values():
    first_level, second_level = direct_codes.encode(
        np.array([5, 0x3FF, 7, 0x100], np.uint32)
    )
    assert (
        first_level["chunks"],
        first_level["continues"][0],
        first_level["ranks"],
    ) == (b"\x05\xff\x07\x00", 0b1010, bytes(4))
    assert (second_level["chunks"], second_level["continues"]) == (b"\x13", b"")


def test_token_store_round_trips_documents_and_supports_position_lookup(
    strained, tmp_path
):
    rows = [
        (9, "last <|endoftext|>"),
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (4, make_random_text(4, 70_000)),
        *((-i, make_random_text(i, 30)) for i in range(1, 60)),
    ]
    store_dir = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    write_token_store(
        make_documents_df(strained, rows),
        store_dir,
        tokenizer_path,
        end_id=70_000,
        segment_tokens=500,
    )

    rows = sort_rows(rows)
    ids = [
        [*doc_tokens, 70_000]
        for doc_tokens in get_reference_token_ids(
            queries.TRAINING_TOKENIZER, [text for _, text in rows]
        )
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (start, doc_id, doc_tokens)
        for start, (doc_id, _), doc_tokens in zip(starts, rows, ids)
    ]
    assert (
        collect_sorted_rows(
            read_documents(strained, store_dir), "start", "doc_id", "ids"
        )
        == expected
    )

    token_stream = [token for doc_tokens in ids for token in doc_tokens]
    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1]
    positions_df = make_df(
        strained,
        "position BIGINT",
        [(pos,) for pos in [*valid_positions, 0, None, -1, len(token_stream)]],
    )
    assert collect_sorted_rows(lookup_tokens(positions_df, store_dir)) == [
        (pos, token_stream[pos]) for pos in sorted(set(valid_positions))
    ]


def test_token_store_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    write_token_store(make_documents_df(spark, []), store_dir, tokenizer_path, end_id=0)
    assert read_documents(spark, store_dir).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, [(1, "text")]), store_dir, tokenizer_path, end_id=0
        )


def test_stored_token_ids_match_reference_tokenizer(spark, data_root):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_root / "sf0.01", "documents")
    )
    ids = [
        [*doc_tokens, 0]
        for doc_tokens in get_reference_token_ids(
            queries.TRAINING_TOKENIZER, [text for _, text in rows]
        )
    ]
    expected = [
        (
            doc_id,
            start,
            len(doc_tokens),
            zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens)),
        )
        for (doc_id, _), start, doc_tokens in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert (
        collect_sorted_rows(queries.token_store_index(spark, str(data_root / "sf0.01")))
        == expected
    )
