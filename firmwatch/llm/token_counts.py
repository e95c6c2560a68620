"""Exact token counts. Long documents are chunked across tasks and merged by aligning the chunk overlaps.

A long text is split into overlapping chunks, and each is encoded with offsets. Tokens near a chunk's edges may be
wrong. Elsewhere, a position where a new pre-token starts is a *stable boundary*: the model encodes each pre-token
independently and the pre-tokenizer scans left to right, so two encodings that share a stable boundary agree from
there on. The first chunk is correct from its start; if each later chunk shares a stable boundary with the previous
one, merging them there gives the tokens of the full text. If an overlap has no shared boundary, the text is
re-chunked with a larger overlap.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.llm.arrays import struct_array
from firmwatch.llm.frames import (
    checkpoint_and_cleanup,
    row_key,
    sanitize_text,
    with_text_fields,
)
from firmwatch.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder

_WIDENING_FACTOR = 8

# Minimum ratio of chunk size to overlap size, so that larger overlaps never multiply the amount of text to encode.
_OVERLAPS_PER_CHUNK = 4

# A chunk split can change this many adjacent pre-tokens, e.g. by turning "'re" into "'" and "r".
_UNSTABLE_PRE_TOKENS = 2

# head and tail map a stable boundary's offset within the overlap to the number of chunk tokens before it.
_ENCODED_CHUNK_SCHEMA = (
    "tokens BIGINT, head MAP<BIGINT, BIGINT>, tail MAP<BIGINT, BIGINT>"
)
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 2**14,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks merged) for each row.

    Counts match encoding the full text without added special tokens. A text of up to ``chunk_chars`` characters
    is a single chunk and is not shuffled. Rows with a null or duplicate id are counted like any other.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    encoder = Encoder(documents.sparkSession, tokenizer_path)
    texts = documents.select("doc_id", sanitize_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_long = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)

    def count_unchunked(batch: pa.Array) -> pa.StructArray:
        return struct_array(n_tokens=encoder.counts(batch))

    short_counts = with_text_fields(
        texts.filter(~is_long),
        count_unchunked,
        "n_tokens BIGINT",
        slice_bytes=ENCODER_SLICE_BYTES,
    )
    counts = short_counts.selectExpr("doc_id", "n_bytes", "n_tokens", "1L AS n_chunks")

    pending = long_texts = texts.filter(is_long).select(row_key(), "n_bytes", "text")
    while True:
        stride = max(chunk_chars, _OVERLAPS_PER_CHUNK * overlap_chars) - overlap_chars
        chunked_counts = checkpoint_and_cleanup(
            _count_tokens_chunked(pending, encoder, stride, overlap_chars)
        )
        aligned = chunked_counts.filter("aligned").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        counts = counts.union(
            aligned.select("row_key.doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        unaligned_keys = chunked_counts.filter("NOT aligned").select("row_key")
        if unaligned_keys.isEmpty():
            return counts
        pending = long_texts.join(unaligned_keys, "row_key", "left_semi")
        overlap_chars = _WIDENING_FACTOR * overlap_chars


def _count_tokens_chunked(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Return each distinct row's ``copies``, whether all its chunks ``aligned``, and if so its ``n_tokens``."""
    chunks = (
        with_text_fields(
            texts,
            partial(_split_into_chunks, stride=stride, overlap=overlap),
            "chunks ARRAY<STRING>",
        )
        .selectExpr("row_key", "n_bytes", "posexplode(chunks) AS (number, text)")
        .groupBy("row_key", "n_bytes", "number", "text")
        .agg(F.expr("count(*) AS copies"))
    )
    encoded = with_text_fields(
        chunks,
        partial(_encode_chunks, encoder=encoder, stride=stride, overlap=overlap),
        _ENCODED_CHUNK_SCHEMA,
    )
    return (
        encoded.withColumn(
            "next_head",
            F.lead("head").over(Window.partitionBy("row_key").orderBy("number")),
        )
        .withColumn(
            "seam",
            F.expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
        )
        .withColumn(
            "own_tokens",
            F.expr("if(next_head IS NULL, tokens, tail[seam] - next_head[seam])"),
        )
        .groupBy("row_key", "n_bytes", "copies")
        .agg(
            F.expr("sum(own_tokens) AS n_tokens"),
            F.expr("count(*) AS n_chunks"),
            F.expr("count(own_tokens) = count(*) AS aligned"),
        )
    )


def _split_into_chunks(texts: pa.Array, stride: int, overlap: int) -> pa.StructArray:
    chunks = [
        [
            text[start : start + stride + overlap]
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        for text in texts.to_pylist()
    ]
    return struct_array(chunks=pa.array(chunks, pa.list_(pa.string())))


def _encode_chunks(
    chunks: pa.Array, encoder: Encoder, stride: int, overlap: int
) -> pa.StructArray:
    """Return each chunk's token count and its stable boundaries in the overlaps with the previous and next chunks."""
    tokenizer = encoder.tokenizer
    # Splitting inside a special token turns up to its length in characters into ordinary text.
    margin = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    token_counts, heads, tails = [], [], []
    for chunk in chunks.to_pylist():
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        boundaries = 1 + np.flatnonzero(
            (np.diff(encoding.word_ids) != 0) & (ends[:-1] <= starts[1:])
        )
        boundaries = boundaries[
            (starts[boundaries] < ends[boundaries]) & (margin <= starts[boundaries])
        ]
        boundaries = boundaries[starts[boundaries] <= len(chunk) - margin][
            _UNSTABLE_PRE_TOKENS:-_UNSTABLE_PRE_TOKENS
        ]
        head = boundaries[starts[boundaries] < overlap]
        tail = boundaries[starts[boundaries] >= stride]
        token_counts.append(len(starts))
        heads.append(dict(zip(starts[head].tolist(), head.tolist())))
        tails.append(dict(zip((starts[tail] - stride).tolist(), tail.tolist())))
    return struct_array(
        tokens=np.array(token_counts),
        head=pa.array(heads, _BOUNDARY_MAP_TYPE),
        tail=pa.array(tails, _BOUNDARY_MAP_TYPE),
    )
