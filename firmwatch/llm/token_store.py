"""Store a corpus on disk as a single stream of token ids, encoded with directly addressable codes.

A store is a directory with two uncompressed Parquet tables, so Spark can commit and read it on any file system.
``segments`` has one row per run of complete documents: their ids, their end offsets, and the code levels as raw
bytes. Each segment records its ``offset`` within its ``part``, the output of one task. ``parts`` holds each part's
start position in the stream. It is written last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmwatch.llm import direct_codes
from firmwatch.llm.arrays import list_array, slice_by_size, slice_texts
from firmwatch.llm.frames import sanitize_text
from firmwatch.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder

_SEGMENT_SCHEMA = f"""
    part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_ends ARRAY<BIGINT>,
    levels {direct_codes.LEVELS_TYPE}"""
_PART_SCHEMA = "part INT, part_start BIGINT"

# Segment rows are large, so keep row groups small to read only a few at a time.
_SEGMENTS_PER_ROW_GROUP = 32

# Bucket size, in tokens, for the range join between positions and segments.
_TOKEN_BATCH_SIZE = 2**18


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = 2**18,
    widths: Sequence[int] = direct_codes.WIDTHS,
) -> None:
    """Encode each text, append ``end_id``, and write all token ids to a new folder in ascending ``doc_id`` order.

    No rows are dropped: an empty text is written as just the end id, null ids sort first, and rows with duplicate
    ids are adjacent in a deterministic order. A segment has at most ``segment_tokens`` tokens, unless it holds a
    single longer document.
    """
    spark = documents.sparkSession
    encoder = Encoder(spark, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_texts(batch["text"], ENCODER_SLICE_BYTES)
        ):
            ids, offsets = encoder.ids(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for span in slice_by_size(np.diff(offsets), segment_tokens):
                start = offsets[span.start]
                end = offsets[span.stop]
                segment = {
                    "part": rows["part"][0].as_py(),
                    "offset": tokens_written + start,
                    "n_tokens": end - start,
                    "doc_ids": rows["doc_id"][span].to_pylist(),
                    "doc_ends": offsets[1:][span] - start,
                    "levels": direct_codes.encode(ids[start:end], widths),
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
            tokens_written += len(ids)

    # Sort before encoding, because range partitioning samples its input and so runs everything upstream twice.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    parquet_options = {
        "parquet.block.row.count.limit": _SEGMENTS_PER_ROW_GROUP,
        "parquet.enable.dictionary": "false",
    }
    writer = sorted_texts.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
        **parquet_options
    )
    writer.parquet(f"{folder}/segments", compression="none")

    part_sizes = sorted(
        _read_segments(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = list(accumulate((size for _, size in part_sizes), initial=0))[:-1]
    parts = pa.table(
        {
            "part": pa.array([part for part, _ in part_sizes], "int32"),
            "part_start": pa.array(part_starts, "int64"),
        }
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(
        f"{folder}/parts", compression="none"
    )


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode each stored document: ``doc_id``, its ``start`` in the stream, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers. Pass ``with_ids=False`` to omit
    the ids and verify a store cheaply.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = direct_codes.decode_range(
                segment["levels"], 0, segment["n_tokens"]
            ).astype("<u4", copy=False)
            offsets = np.array([0, *segment["doc_ends"]])
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": list_array(offsets, ids.astype(np.int64))}
                    if with_ids
                    else {}
                )
            )

    output_schema = (
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        + ", ids ARRAY<BIGINT>" * with_ids
    )
    return _read_segments_with_offsets(spark, folder).mapInArrow(
        decode_segments, output_schema
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position`` in the stream, dropping null and out-of-range positions.

    Positions are grouped by segment, and only the requested ids are decoded.
    """
    segments = _read_segments_with_offsets(positions.sparkSession, folder)
    buckets_sql = f"sequence(start div {_TOKEN_BATCH_SIZE}, (start + n_tokens - 1) div {_TOKEN_BATCH_SIZE})"
    segment_buckets = segments.selectExpr(
        "start", "n_tokens", f"explode({buckets_sql}) AS stretch"
    )
    offsets_by_segment = (
        positions.selectExpr("position", f"position div {_TOKEN_BATCH_SIZE} AS stretch")
        .distinct()
        .join(segment_buckets, "stretch")
        .where("position >= start AND position < start + n_tokens")
        .groupBy("start")
        .agg(F.expr("collect_list(position - start) AS places"))
    )

    def decode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offsets = np.array(segment["places"])
            ids = direct_codes.take(segment["levels"], offsets)
            yield pa.record_batch(
                {
                    "position": segment["start"] + offsets,
                    "token_id": ids.astype(np.int64),
                }
            )

    return offsets_by_segment.join(
        segments.select("start", "levels"), "start"
    ).mapInArrow(decode_tokens, "position LONG, token_id LONG")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read segments with their ``start`` in the stream. ``parts`` has one row per write task, so it is broadcast."""
    parts = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts"))
    return (
        _read_segments(spark, folder)
        .join(parts, "part")
        .withColumn("start", F.expr("part_start + offset"))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
