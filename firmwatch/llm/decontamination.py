"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``w`` consecutive word k-grams, the one with the minimum hash is selected as a fingerprint. The
selection depends only on those ``w + k - 1`` words, so two texts that share a span of that length also share a
fingerprint within it. Each fingerprint stores ``w - 1`` context words on either side. Joining on fingerprints and
extending each hit across the matching context therefore recovers every shared span exactly, without rereading either
text.

The corpus is scanned once and its texts are never shuffled. Before the join, a bounded-size bitmap filter drops nearly
all fingerprints that are absent from the benchmark, with no false negatives.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.arrays import list_array, matrix_to_list_array, struct_array
from firmwatch.llm.frames import checkpoint_and_cleanup, row_key, with_text_fields
from firmwatch.llm.words import ALPHANUMERIC, hash_ngrams, ngram_starts, hash_words
from firmwatch.operators.skew import broadcast_if_small

# Bitmap filter bits per benchmark fingerprint, capped at 32 MiB in total. Saturation only adds false positives.
_BITMAP_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 2**28

_FINGERPRINT_SCHEMA = """
    n_words BIGINT,
    prints ARRAY<STRUCT<fingerprint: BIGINT, needed: INT, at: BIGINT, before: ARRAY<BIGINT>, after: ARRAY<BIGINT>>>"""

# Padding values for context positions outside a text. They differ so that a hit stops at the text boundary.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1


def find_benchmark_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    span_words: int = 13,
    gram_words: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Compute each row's overlap with ``benchmark_df``, which has columns ``(item_id, text)``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is a hit if it
    falls within ``span_words`` consecutive words shared with an item, or within a full match of a shorter item. The
    output columns are ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (half-open ``[start, end)`` word ranges of the hits),
    ``item_ids`` (sorted strings) and ``contaminated`` (at least one word, and at least ``min_percent`` of all, are hits).

    Rows with a null or duplicate id are processed like any other. Items with no words match nothing, duplicate items
    count once, and items with a null id produce hits but are omitted from ``item_ids``.
    """
    return _compute_overlaps(
        documents_df, benchmark_df, span_words, gram_words, min_percent
    ).drop("row_key")


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    span_words: int = 13,
    gram_words: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows of ``documents_df`` that ``find_benchmark_overlaps`` flags as contaminated."""
    overlaps_df = _compute_overlaps(
        documents_df, benchmark_df, span_words, gram_words, min_percent
    )
    contaminated_keys_df = broadcast_if_small(
        checkpoint_and_cleanup(
            overlaps_df.filter("contaminated").select("row_key").distinct()
        )
    )
    keyed_df = documents_df.select(row_key(), F.struct("*").alias("document"))
    return keyed_df.join(contaminated_keys_df, "row_key", "left_anti").select(
        "document.*"
    )


def _compute_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    span_words: int,
    gram_words: int,
    min_percent: int,
) -> DataFrame:
    if not 1 <= gram_words <= span_words:
        raise ValueError("a k-gram needs at least one word and no more than a span has")
    winnower = _Winnower(span_words, gram_words)
    items_df = with_text_fields(
        benchmark_df.select("item_id", "text"),
        winnower.item_prints,
        _FINGERPRINT_SCHEMA,
    )
    items_df = checkpoint_and_cleanup(
        items_df.selectExpr("CAST(item_id AS STRING)", "inline(prints)")
        .drop("at")
        .distinct()
    )

    counts_by_length = dict(items_df.groupBy("needed").count().collect())
    match_lengths = sorted({span_words, *counts_by_length})
    bitmap_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(items_df, sum(counts_by_length.values()))
    )

    def fingerprint_batch(texts: pa.Array) -> pa.StructArray:
        return winnower.document_prints(
            texts,
            match_lengths,
            lambda hashes: _might_contain(bitmap_broadcast.value, hashes),
        )

    fingerprinted_df = checkpoint_and_cleanup(
        with_text_fields(
            documents_df.select(row_key(), "text"),
            fingerprint_batch,
            _FINGERPRINT_SCHEMA,
        ).drop("text")
    )
    hits_df = _extend_hits(
        fingerprinted_df.selectExpr("row_key", "inline(prints)"), items_df, winnower
    )
    return fingerprinted_df.join(
        checkpoint_and_cleanup(_merge_hits(hits_df)), "row_key", "left"
    ).selectExpr(
        "row_key",
        "row_key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
    )


def _extend_hits(
    candidates_df: DataFrame, items_df: DataFrame, winnower: "_Winnower"
) -> DataFrame:
    """Join rows to benchmark items on fingerprint and extend each hit to the shared word range ``[start, end)``."""

    def common_prefix_length(side: str) -> str:
        return f"(array_position(array_append(zip_with({side}, item_{side}, (x, y) -> x = y), false), false) - 1)"

    ngram_length = f"if(needed = {winnower.span_words}, {winnower.gram_words}, needed)"
    items_df = items_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return (
        candidates_df.join(broadcast_if_small(items_df), ["fingerprint", "needed"])
        .withColumn("start", F.expr(f"at - {common_prefix_length('before')}"))
        .withColumn(
            "end", F.expr(f"at + {ngram_length} + {common_prefix_length('after')}")
        )
        .filter("end - start >= needed")
    )


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge each row's hits into disjoint spans. Aggregation state is bounded by the row's length and the item count."""
    span_starts = (
        "filter(words, (word, place) -> NOT get(words, place - 1) <=> word - 1)"
    )
    inclusive_ends = (
        "filter(words, (word, place) -> NOT get(words, place + 1) <=> word + 1)"
    )
    return (
        hits_df.groupBy("row_key")
        .agg(
            F.expr("collect_set(struct(start, end)) AS hits"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn(
            "words", F.expr("transform(hits, hit -> sequence(hit.start, hit.end - 1))")
        )
        .withColumn("words", F.sort_array(F.array_distinct(F.flatten("words"))))
        .selectExpr(
            "row_key",
            "item_ids",
            "CAST(size(words) AS BIGINT) AS n_hit",
            f"zip_with({span_starts}, {inclusive_ends}, (start, last) -> struct(start, last + 1 AS end)) AS spans",
        )
    )


def _build_bitmap_filter(items_df: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap that sets one bit per fingerprint, indexed by the fingerprint's low bits."""
    num_bits = min(
        2 ** (_BITMAP_BITS_PER_FINGERPRINT * max(num_fingerprints, 1)).bit_length(),
        _MAX_BITMAP_BITS,
    )
    nonzero_words = (
        items_df.groupBy(F.expr(f"(fingerprint & {num_bits - 1}) div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(fingerprint & 63 AS INT))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap[hashes >> 6 & (len(bitmap) - 1)] >> (hashes & 63) & 1 == 1


@dataclass(frozen=True)
class _Winnower:
    """Selects fingerprints, each with its minimum match length in ``needed``. A short item is hashed as one fingerprint."""

    span_words: int
    gram_words: int

    def item_prints(self, texts: pa.Array) -> pa.StructArray:
        word_hashes, offsets = hash_words(texts, ALPHANUMERIC)
        fingerprints_by_length = {self.span_words: self._winnowed(word_hashes, offsets)}
        for length in range(1, self.span_words):
            starts = offsets[:-1][np.diff(offsets) == length]
            if len(starts):
                fingerprints_by_length[length] = (
                    starts,
                    hash_ngrams(word_hashes, length).view(np.int64)[starts],
                )
        return self._in_context(
            word_hashes, offsets, fingerprints_by_length, _ITEM_EDGE
        )

    def document_prints(
        self,
        texts: pa.Array,
        match_lengths: Sequence[int],
        prefilter: Callable[[np.ndarray], np.ndarray],
    ) -> pa.StructArray:
        word_hashes, offsets = hash_words(texts, ALPHANUMERIC)
        fingerprints_by_length = {}
        for length in match_lengths:
            if length == self.span_words:
                starts, hashes = self._winnowed(word_hashes, offsets)
            else:
                starts = ngram_starts(offsets, length)
                hashes = hash_ngrams(word_hashes, length).view(np.int64)[starts]
            is_candidate = prefilter(hashes)
            fingerprints_by_length[length] = starts[is_candidate], hashes[is_candidate]
        return self._in_context(
            word_hashes, offsets, fingerprints_by_length, _DOCUMENT_EDGE
        )

    def _winnowed(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the minimum-hash k-gram in each window, taking the rightmost on ties."""
        gram_hashes = hash_ngrams(word_hashes, self.gram_words).view(np.int64)
        min_hashes = gram_hashes.copy()
        min_offsets = np.zeros(len(gram_hashes), np.int16)
        for shift in range(1, self.span_words - self.gram_words + 1):
            np.putmask(
                min_offsets[:-shift], gram_hashes[shift:] <= min_hashes[:-shift], shift
            )
            np.minimum(
                min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift]
            )
        window_starts = ngram_starts(offsets, self.span_words)
        positions = window_starts + min_offsets[window_starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return positions, gram_hashes[positions]

    def _in_context(
        self,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
        fingerprints_by_length: dict,
        pad_value: int,
    ) -> pa.StructArray:
        """Group fingerprints by text and attach the context words before and after each one, nearest first."""
        match_lengths = np.repeat(
            np.array(list(fingerprints_by_length), np.int32),
            [len(starts) for starts, _ in fingerprints_by_length.values()],
        )
        starts, hashes = map(np.concatenate, zip(*fingerprints_by_length.values()))
        order = np.argsort(starts, kind="stable")
        starts, hashes, match_lengths = (
            starts[order],
            hashes[order],
            match_lengths[order],
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1

        def gather_context(relative_positions: np.ndarray) -> pa.ListArray:
            positions = starts[:, None] + relative_positions
            is_valid = (offsets[text_indices, None] <= positions) & (
                positions < offsets[text_indices + 1, None]
            )
            is_valid &= (match_lengths == self.span_words)[:, None]
            return matrix_to_list_array(
                np.where(
                    is_valid,
                    word_hashes.view(np.int64).take(positions, mode="clip"),
                    pad_value,
                )
            )

        context_offsets = np.arange(self.span_words - self.gram_words)
        fingerprints = struct_array(
            fingerprint=hashes,
            needed=match_lengths,
            at=starts - offsets[text_indices],
            before=gather_context(-1 - context_offsets),
            after=gather_context(self.gram_words + context_offsets),
        )
        return struct_array(
            n_words=np.diff(offsets),
            prints=list_array(np.searchsorted(starts, offsets), fingerprints),
        )
