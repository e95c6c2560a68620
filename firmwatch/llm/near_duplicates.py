"""Near-duplicate detection using MinHash LSH, signature filtering, exact verification and connected components.

Documents with identical shingle sets are deduplicated first. The rest are hashed into buckets, one per signature
band. Comparisons run inside tasks on *tiles*, which are bounded subsets of a bucket's documents. Each tile emits
only the edges of a spanning forest rather than all similar pairs.

Most buckets fit in one tile. Documents in skewed buckets are first randomly partitioned into blocks for two rounds,
which connects a large cluster of near duplicates with work linear in its size. Documents still outside their
bucket's largest component are then compared against every block of the bucket, so blocking does not reduce recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.arrays import (
    list_array,
    get_list_buffers,
    counts_to_offsets,
    concat_ranges,
    matrix_to_list_array,
    run_offsets,
    slice_by_size,
    struct_array,
    slice_texts,
    rebatch_by_key,
)
from firmwatch.llm.frames import checkpoint_and_cleanup, sanitize_text, with_text_fields
from firmwatch.llm.minhash import (
    Banding,
    compute_set_digests,
    compute_shingle_sets,
    compute_signatures,
)
from firmwatch.llm.stars import find_connected_components

# A document uses one extra block slot per this many shingles, which bounds memory per tile.
_SHINGLES_PER_SLOT = 2**13

# Rounds of random blocking for skewed buckets. The second round connects the blocks of the first.
_BLOCKING_ROUNDS = 2

# Number of signature pairs a task compares per batch.
_PAIR_BATCH_SIZE = 2**13


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_probability: float = 1e-4,
    block_places: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with only A-Z lowercased. Two documents match if the Jaccard similarity of
    their full shingle sets is at least ``similarity``; groups are the connected components of these matches. LSH
    banding and the signature filter each miss a pair exactly at the threshold with probability ``miss_probability``,
    and more similar pairs far less often.

    Texts with no words never match. Rows that share an id are treated as one document with the matches of all its
    texts. Rows with a null id never match, have a null ``component_id`` and are not kept.
    """
    banding = Banding.finding(similarity, miss_probability)
    search = _SimilaritySearch(
        shingle_words, Fraction(similarity).limit_denominator(10**6), banding
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    sketch_schema = "n_shingles BIGINT, digest ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    sketches = checkpoint_and_cleanup(
        with_text_fields(texts, search.sketch, sketch_schema).drop("text")
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches = checkpoint_and_cleanup(
        valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_matches = valid_sketches.select("digest", "doc_id").join(
        unique_sketches.selectExpr("digest", "doc_id AS original"), "digest"
    )

    collisions = checkpoint_and_cleanup(
        _find_bucket_collisions(unique_sketches, block_places)
    )
    candidate_texts = checkpoint_and_cleanup(
        texts.join(
            collisions.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )
    signatures = checkpoint_and_cleanup(
        with_text_fields(candidate_texts, search.sketch, sketch_schema).select(
            "doc_id", "signature"
        )
    )

    skewed_collisions = collisions.filter("crowd IS NOT NULL")
    tiles = _build_small_bucket_tiles(collisions.filter("crowd IS NULL"))
    has_skew = skewed_collisions.count() > 0
    if has_skew:
        tiles = tiles.unionByName(
            _build_skewed_bucket_tiles(skewed_collisions, block_places)
        )
    components = find_connected_components(
        exact_matches.drop("digest").union(
            search.links(tiles, signatures, candidate_texts)
        )
    )
    if has_skew:
        residual_edges = search.links(
            _build_residual_tiles(skewed_collisions, components, block_places),
            signatures,
            candidate_texts,
        )
        components = (
            find_connected_components(components.union(residual_edges))
            if residual_edges.count()
            else components
        )

    labelled = sketches.withColumn(
        "node", F.coalesce("doc_id", F.xxhash64("digest"))
    ).join(components, "node", "left")
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(parent, doc_id)) AS component_id",
        "doc_id IS NOT NULL AND parent IS NULL AS kept",
    )


def remove_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the minimum id in each ``find_near_duplicate_groups`` group.

    Ties between rows that share this id are broken deterministically. Rows with a null id are dropped.
    """
    kept_ids = (
        find_near_duplicate_groups(documents, **options).filter("kept").select("doc_id")
    )
    kept_rows = documents.select("doc_id", F.struct("*").alias("document")).join(
        kept_ids, "doc_id", "left_semi"
    )
    canonical_row = F.min_by("document", F.xxhash64(F.to_json("document")))
    return (
        kept_rows.groupBy("doc_id")
        .agg(canonical_row.alias("document"))
        .select("document.*")
    )


def _find_bucket_collisions(sketches: DataFrame, block_places: int) -> DataFrame:
    """Return one row per document and ``band`` whose ``bucket`` contains more than one document.

    For skewed buckets (too large for one tile), ``crowd`` is the bucket's minimum document id; otherwise it is null.
    """
    bands = sketches.selectExpr(
        "doc_id",
        f"CAST(1 + n_shingles div {_SHINGLES_PER_SLOT} AS INT) AS places",
        "posexplode(signature)",
    )
    bucketed = bands.selectExpr(
        "xxhash64(pos, col) AS bucket", "pos AS band", "doc_id", "places"
    )
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.expr("count(*) > 1 AS shared"),
        F.expr(f"if(sum(places) > {block_places}, min(doc_id), NULL) AS crowd"),
    )
    return bucketed.join(
        checkpoint_and_cleanup(bucket_stats.filter("shared").drop("shared")), "bucket"
    )


def _build_small_bucket_tiles(collisions: DataFrame) -> DataFrame:
    """Build one tile per small bucket, deduplicating buckets that contain the same set of documents."""
    return (
        collisions.groupBy("bucket", "band")
        .agg(F.expr("sort_array(collect_set(doc_id)) AS doc_ids"))
        .groupBy("doc_ids")
        .agg(F.expr("collect_set(band) AS bands"))
        .selectExpr("xxhash64(doc_ids) AS tile", "bands", "explode(doc_ids) AS doc_id")
        .selectExpr("*", "doc_id AS side", "doc_id AS component")
    )


def _build_skewed_bucket_tiles(
    skewed_collisions: DataFrame, block_places: int
) -> DataFrame:
    """Build one tile per block and blocking round, assigning each document to its minimum ``crowd`` across bands."""
    documents = skewed_collisions.groupBy("doc_id", "places").agg(
        F.expr("min(crowd) AS crowd"), F.expr("collect_set(band) AS bands")
    )
    documents = checkpoint_and_cleanup(documents)
    block_counts = documents.groupBy("crowd").agg(
        F.expr(f"ceil(sum(places) / {block_places}) AS blocks")
    )
    replicated = documents.join(
        checkpoint_and_cleanup(block_counts), "crowd"
    ).withColumn("deal", F.expr(f"explode(sequence(1, {_BLOCKING_ROUNDS}))"))
    tile_expr = "xxhash64(crowd, deal, pmod(xxhash64(deal, doc_id), blocks)) AS tile"
    return replicated.selectExpr(
        tile_expr, "bands", "doc_id", "doc_id AS side", "doc_id AS component"
    )


def _build_residual_tiles(
    skewed_collisions: DataFrame, components: DataFrame, block_places: int
) -> DataFrame:
    """Build tiles that compare each document outside its bucket's largest component with the rest of the bucket.

    Buckets with the same largest component overlap heavily, so they are merged. Residual documents fill the first
    blocks and the largest component fills the rest. Each residual block is paired with itself and every later block.
    """
    labelled = skewed_collisions.join(
        components.toDF("doc_id", "parent"), "doc_id", "left"
    )
    labelled = checkpoint_and_cleanup(
        labelled.withColumn("component", F.coalesce("parent", "doc_id")).drop(
            "parent", "crowd"
        )
    )
    multi_component_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("count(*) AS components"),
        )
        .filter("components > 1")
    )
    documents = labelled.join(
        checkpoint_and_cleanup(multi_component_buckets), "bucket"
    ).groupBy("largest", "doc_id", "component", "places")
    documents = checkpoint_and_cleanup(
        documents.agg(F.expr("collect_set(band) AS bands"))
    )
    block_counts = documents.groupBy("largest").agg(
        F.expr(
            f"ceil(sum(places) FILTER (WHERE component <> largest) / {block_places}) AS stray_blocks"
        ),
        F.expr(
            f"ceil(sum(places) FILTER (WHERE component = largest) / {block_places}) AS other_blocks"
        ),
    )

    hash_expr = "xxhash64(doc_id)"
    block_expr = f"if(component = largest, stray_blocks + pmod({hash_expr}, other_blocks), pmod({hash_expr}, stray_blocks))"
    paired_blocks_expr = (
        "sequence(0, stray_blocks + if(component = largest, 0, other_blocks) - 1)"
    )
    return (
        documents.join(checkpoint_and_cleanup(block_counts), "largest")
        .selectExpr(
            "largest",
            "bands",
            "doc_id",
            "component",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS facing",
        )
        .selectExpr(
            "xxhash64(largest, least(block, facing), greatest(block, facing)) AS tile",
            "bands",
            "doc_id",
            "if(block = facing, doc_id, block) AS side",
            "component",
        )
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side logic for computing MinHash sketches and finding similar documents within tiles."""

    shingle_words: int
    similarity: Fraction
    banding: Banding

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=matrix_to_list_array(compute_set_digests(shingles, offsets)),
            signature=matrix_to_list_array(
                compute_signatures(shingles, offsets, self.banding.bands)
            ),
        )

    def links(
        self, tiles: DataFrame, signatures: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return edges between the components of similar documents that share a tile but differ in ``side``.

        Signatures are shuffled to every tile, but a text only to tiles where it has a candidate pair to verify.
        """
        candidates = _repartition_by_tile(tiles.join(signatures, "doc_id")).mapInArrow(
            self._propose,
            "tile BIGINT, doc_id BIGINT, component BIGINT, partners ARRAY<BIGINT>",
        )
        return checkpoint_and_cleanup(
            _repartition_by_tile(candidates.join(texts, "doc_id")).mapInArrow(
                self._confirm, "one BIGINT, other BIGINT"
            )
        )

    def _propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the documents in pairs that pass the signature filter, with later-row candidates in ``partners``."""
        for batch in rebatch_by_key(batches, "tile"):
            left, right = map(np.concatenate, zip(*self._agreeing_pairs(batch)))
            counts = np.bincount(left, minlength=len(batch))
            partners = list_array(
                counts_to_offsets(counts), batch["doc_id"].take(right)
            )
            is_candidate = counts + np.bincount(right, minlength=len(batch)) > 0
            yield batch.select(["tile", "doc_id", "component"]).append_column(
                "partners", partners
            ).filter(is_candidate)

    def _agreeing_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of pairs that pass the signature filter.

        To avoid duplicate comparisons, a pair is tested only in tiles that cover its first matching band.
        """
        side = batch["side"].to_numpy()
        component = batch["component"].to_numpy()
        signatures = get_list_buffers(batch["signature"])[0].reshape(len(batch), -1)
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        row_indices = np.arange(len(batch))
        bands, band_offsets = get_list_buffers(batch["bands"])
        covers_band = np.zeros(signatures.shape, bool)
        covers_band[np.repeat(row_indices, np.diff(band_offsets)), bands] = True

        pair_counts = (
            np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - row_indices - 1
        )
        for span in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[span], pair_counts[span])
            right = concat_ranges(row_indices[span] + 1, pair_counts[span])
            needs_comparison = (side[left] != side[right]) & (
                component[left] != component[right]
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            differences = signatures[left] ^ signatures[right]
            band_matches = differences == 0
            selected = np.flatnonzero(
                band_matches.any(axis=1)
                & covers_band[left, band_matches.argmax(axis=1)]
            )
            selected = selected[
                (differences[selected].view(np.uint8) == 0).sum(axis=1)
                >= self.banding.least_agreement
            ]
            yield left[selected], right[selected]

    def _confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_bounds = pairwise(run_offsets(batch["tile"].to_numpy()).tolist())
            edges = [
                edge
                for start, end in tile_bounds
                for edge in self._spanning_links(batch[start:end])
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
            )

    def _spanning_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield edges for candidate pairs that pass the exact Jaccard check, skipping pairs already connected."""
        shingle_sets = []
        for span in slice_texts(tile["text"]):
            shingles, offsets = compute_shingle_sets(
                tile["text"][span], self.shingle_words
            )
            shingle_sets += np.split(shingles, offsets[1:-1])
        doc_ids = tile["doc_id"].to_numpy()
        component = tile["component"].to_numpy().copy()
        for i, partners in enumerate(tile["partners"]):
            for j in np.flatnonzero(
                np.isin(doc_ids, partners.values.to_numpy())
                & (component != component[i])
            ):
                if component[j] != component[i] and self._similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    min_id, max_id = sorted((component[i], component[j]))
                    component[component == max_id] = min_id
                    yield min_id, max_id

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        # A stable sort merges the two sorted runs in linear time.
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            intersection_size * self.similarity.denominator
            >= (len(merged) - intersection_size) * self.similarity.numerator
        )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")
