"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host share a template. Their lines are aligned by longest common subsequence
(LCS), and shared lines are treated as boilerplate regardless of markup. Diffing alone has two failure modes, which
markup heuristics handle where possible: ads, teasers and comments differ between pages but are not content, and two
articles may share a paragraph that is real content.

Neighbours are found with one distributed sort of the distinct normalized URLs, so no host is collected into a single
task. Neighbour pages are shuffled as line hashes. Only candidate content lines are shuffled as text, once and
compressed.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.arrays import struct_array
from firmwatch.llm.frames import checkpoint_and_cleanup, sanitize_text, with_text_fields
from firmwatch.llm.page_lines import (
    ARTICLE,
    FURNITURE,
    LINKS,
    MAIN,
    PROSE,
    parse_page_lines,
)
from firmwatch.operators.ranking import with_position

# A neighbour sharing more than this fraction of a page's candidate content is treated as a duplicate and skipped.
DUPLICATE_THRESHOLD = 0.9

# Maximum LCS table size (in line pairs) to backtrack directly. Larger inputs are split in half first.
_TRACE_CELLS = 2**24

_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(\?[^#]*)?"
)
_EXTRACTED_SCHEMA = "text STRING, partner STRING, n_shared_lines INT"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` (one block per line) for each ``(page_id, url, html)`` row.

    ``partner`` is the normalized URL the page was diffed against, and ``n_shared_lines`` counts the aligned lines.
    Of the two adjacent URLs on the host, the one with the longer common prefix is used (the earlier on a tie), unless
    that page is a near duplicate. Pages with no partner, including those with no URL, fall back to markup heuristics.
    Null HTML yields empty text. Duplicate rows each produce a result and are never paired with each other, and ids
    are only passed through.
    """
    normalized = pages.select("page_id", "url", "html").withColumns(
        _normalize_url(sanitize_text("url"))
    )
    neighbours = checkpoint_and_cleanup(
        _find_neighbour_pages(normalized.filter("host <> ''"))
    )

    # Reparsing is cheaper than storing a second copy of all texts during the neighbour search.
    parsed = with_text_fields(
        normalized, _parse_pages, "hashes BINARY, marks BINARY, content BINARY", "html"
    )
    join_key = F.when(F.col("host") != "", F.col("address")).otherwise(
        F.concat(F.lit("/"), F.xxhash64("html"))
    )
    joined = (
        parsed.withColumn("address", join_key)
        .drop("html", "host")
        .join(neighbours, "address", "left")
    )
    extracted = F.arrow_udf(_extract_batch, _EXTRACTED_SCHEMA)(
        F.struct("address", "hashes", "marks", "content", "neighbours")
    )
    return joined.select("page_id", "url", F.inline(F.array(extracted)))


def _normalize_url(url: Column) -> dict[str, Column]:
    """Return the lowercase ``host`` and the normalized ``address`` (host, path without trailing slash, and query)."""
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    path = F.concat(F.lit("/"), F.btrim(path, F.lit("/")))
    return {"host": F.lower(host), "address": F.concat(F.lower(host), path, query)}


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Return each address's previous and next address on the same host, with the line hashes of one page for each."""
    hashed = with_text_fields(pages, _parse_to_hashes, "hashes BINARY", "html")
    addresses = hashed.groupBy("host", "address").agg(F.max("hashes").alias("hashes"))
    ordered = with_position(addresses, ["host", "address"])
    stacked = ordered.selectExpr(
        "host",
        """stack(
            3, position, address, NULL,
            position - 1, NULL, struct(address, hashes),
            position + 1, NULL, struct(address, hashes)
        ) AS (position, address, neighbour)""",
    )
    grouped = stacked.groupBy("host", "position").agg(
        F.max("address").alias("address"),
        F.sort_array(F.collect_list("neighbour")).alias("neighbours"),
    )
    return grouped.filter("address IS NOT NULL").select("address", "neighbours")


def _parse_pages(pages: pa.Array) -> pa.StructArray:
    """Return each page's line hashes, line flags and the compressed text of its candidate content lines."""
    parsed = [parse_page_lines(html) for html in pages.to_pylist()]
    contents = (
        "\n".join(page.texts[index] for index in _select_candidate_lines(page.marks))
        for page in parsed
    )
    return struct_array(
        hashes=pa.array([_hash_lines(page.texts) for page in parsed], pa.binary()),
        marks=pa.array([page.marks for page in parsed], pa.binary()),
        content=pa.array(
            [zlib.compress(content.encode()) for content in contents], pa.binary()
        ),
    )


def _select_candidate_lines(marks: bytes) -> list[int]:
    """Return the indices of candidate content lines, always excluding boilerplate.

    Prefer the article, then the main region, then fall back to all lines that are not mostly links.
    """
    region = next(
        (
            bit
            for bit in (ARTICLE, MAIN)
            if any(flags & (bit | FURNITURE) == bit for flags in marks)
        ),
        0,
    )
    excluded = FURNITURE if region else FURNITURE | LINKS
    return [
        index
        for index, flags in enumerate(marks)
        if flags & (region | excluded) == region
    ]


def _parse_to_hashes(pages: pa.Array) -> pa.StructArray:
    hashes = [_hash_lines(parse_page_lines(html).texts) for html in pages.to_pylist()]
    return struct_array(hashes=pa.array(hashes, pa.binary()))


def _hash_lines(lines: list[str]) -> bytes:
    return b"".join([blake2b(line.encode(), digest_size=8).digest() for line in lines])


def _extract_batch(pages: pa.Array) -> pa.Array:
    texts, partners, shared_counts = zip(
        *(_extract_page_text(**page.as_py()) for page in pages)
    )
    return struct_array(
        text=pa.array(texts),
        partner=pa.array(partners, pa.string()),
        n_shared_lines=pa.array(shared_counts, pa.int32()),
    )


def _extract_page_text(
    address: str, hashes: bytes, marks: bytes, content: bytes, neighbours: list | None
) -> tuple[str, str | None, int]:
    """Return a page's main text, the address it was diffed against and the number of shared lines."""
    candidate_lines = dict(
        zip(
            _select_candidate_lines(marks),
            zlib.decompress(content).decode().split("\n"),
        )
    )
    page_hashes = memoryview(hashes).cast("Q").tolist()
    partner, shared_indices = None, set()
    for neighbour in sorted(
        neighbours or (),
        key=lambda other: -len(commonprefix([address, other["address"]])),
    ):
        neighbour_hashes = memoryview(neighbour["hashes"]).cast("Q").tolist()
        aligned_indices = set(longest_common_subsequence(page_hashes, neighbour_hashes))
        if neighbour_hashes and not _is_near_duplicate(
            candidate_lines, aligned_indices
        ):
            partner, shared_indices = neighbour["address"], aligned_indices
            break

    content_lines = (
        line
        for index, line in candidate_lines.items()
        if index not in shared_indices or _is_main_content_prose(marks[index])
    )
    return "\n".join(content_lines), partner, len(shared_indices)


def _is_main_content_prose(flags: int) -> bool:
    return bool(flags & (ARTICLE | MAIN) and flags & PROSE)


def _is_near_duplicate(lines: dict[int, str], aligned_indices: set[int]) -> bool:
    shared_chars = sum(
        len(line) for index, line in lines.items() if index in aligned_indices
    )
    return shared_chars > DUPLICATE_THRESHOLD * sum(map(len, lines.values()))


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common = set(left) & set(right)
    common_indices = [index for index, item in enumerate(left) if item in common]
    aligned_indices = _backtrack_lcs(
        [left[index] for index in common_indices],
        [item for item in right if item in common],
    )
    return [common_indices[index] for index in aligned_indices]


def _backtrack_lcs(left: list[int], right: list[int]) -> list[int]:
    """Backtrack through the LCS table, first splitting large inputs on an optimal path (Hirschberg, 1975)."""
    if len(left) > 1 and len(left) * len(right) > _TRACE_CELLS:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        return _backtrack_lcs(left[:mid], right[:split]) + [
            mid + index for index in _backtrack_lcs(left[mid:], right[split:])
        ]

    rows = list(_iter_lcs_rows(left, right))
    indices = []
    end = len(right)
    for index in reversed(range(len(left))):
        column_mask = (1 << end) - 1
        increments = ~rows[index + 1] & column_mask
        if increments.bit_count() > (~rows[index] & column_mask).bit_count():
            indices.append(index)
            end = increments.bit_length() - 1
    return indices[::-1]


def _iter_lcs_rows(left: list[int], right: list[int]) -> Iterator[int]:
    """Yield each row of the LCS table as a bit vector, with a zero bit where the length increases (Hyyrö, 2004)."""
    indices_by_item = defaultdict(list)
    for index, item in enumerate(right):
        indices_by_item[item].append(index)
    frequent_masks = {
        item: sum(1 << index for index in indices)
        for item, indices in indices_by_item.items()
        if len(indices) > 8
    }
    row = full_mask = (1 << len(right)) - 1
    yield row
    for item in left:
        matches = row & (
            frequent_masks.get(item)
            or sum(1 << index for index in indices_by_item.get(item, ()))
        )
        row = ((row + matches) | (row - matches)) & full_mask
        yield row


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    for row in _iter_lcs_rows(left, right):
        last_row = row
    bits = np.unpackbits(
        np.frombuffer(last_row.to_bytes(len(right) // 8 + 1, "little"), np.uint8),
        bitorder="little",
    )
    return np.concatenate([[0], np.cumsum(bits[: len(right)] == 0)])
