"""Train sparse linear models on a bounded sample of labelled texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.arrays import list_array, get_list_buffers, run_offsets, struct_array
from firmwatch.llm.frames import checkpoint_and_cleanup, sanitize_text, with_text_fields


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: row ``i`` holds the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, keys: np.ndarray, feature_bits: int, num_rows: int
    ) -> "SparseRows":
        """Build a count matrix from keys packed as ``(row << feature_bits) | feature``."""
        keys = np.sort(keys)
        run_bounds = run_offsets(keys)
        keys = keys[run_bounds[:-1]]
        offsets = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=keys.dtype) << feature_bits
        )
        return cls(
            offsets,
            (keys & (2**feature_bits - 1)).astype(np.intp),
            np.diff(run_bounds).astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row."""
        sums = np.zeros(len(self), entry_values.dtype)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return linear scores of shape (rows, outputs), given ``weights`` of shape (outputs, features)."""
        return np.column_stack(
            [self.row_sums(coefs[self.features] * self.values) for coefs in weights]
        )


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled feature rows, with ``targets`` holding each row's label as an index into the sorted ``classes``."""

    rows: SparseRows
    targets: np.ndarray
    classes: list
    class_sizes: np.ndarray


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    max_rows: int,
    max_bytes: int,
) -> TrainingSample:
    """Featurize a stratified sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    ``labels`` has the columns ``(doc_id, label)``. Classes get equal quotas, and any quota a small class cannot fill
    is redistributed to the others. Sampling hashes the id, so it is deterministic. Label rows containing a null are
    dropped and duplicate label rows count once; if several texts share an id, the lexicographically smallest is used.
    Only the sampled ids are broadcast; the corpus is not shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().limit(max_rows + 1).collect())
    if len(class_sizes) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every class")
    class_size_map = F.create_map(
        *(F.lit(part) for item in class_sizes.items() for part in item)
    )
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * (
        class_size_map[F.col("label")] if class_sizes else 1
    )
    sampled_labels = (
        labels.distinct()
        .withColumn("draw", sample_key)
        .orderBy("draw", "label")
        .limit(max_rows)
    )

    texts = documents.select("doc_id", sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = checkpoint_and_cleanup(
        texts.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))
    )
    lengths = (
        texts.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget_keys = lengths["draw"].to_numpy()[
        np.cumsum(lengths["bytes"].to_numpy()) > max_bytes
    ]
    texts = texts.filter(F.col("draw") < float(over_budget_keys.min(initial=np.inf)))

    def featurize_batch(batch: pa.Array) -> pa.StructArray:
        rows = featurize(batch)
        features = list_array(rows.offsets, rows.features.astype(np.int32))
        return struct_array(
            features=features, values=list_array(rows.offsets, rows.values)
        )

    features_df = with_text_fields(
        texts, featurize_batch, "features ARRAY<INT>, values ARRAY<FLOAT>"
    )
    table = features_df.selectExpr(
        "xxhash64(label, doc_id) AS turn", "label", "features", "values"
    ).toArrow()
    table = table.sort_by("turn")
    classes, targets = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    features, offsets = get_list_buffers(table["features"])
    rows = SparseRows(offsets, features, get_list_buffers(table["values"])[0])
    return TrainingSample(
        rows,
        targets,
        classes.tolist(),
        np.array([class_sizes[label] for label in classes]),
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal (follow-the-regularised-leader) with per-coordinate learning rates and an elastic-net penalty.

    See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). ``l1`` and ``l2`` are relative to the
    loss summed over one epoch; ``l1`` drives most weights to exactly zero.
    """

    rate: float
    l1: float
    l2: float
    passes: int
    smoothing: float = 1.0
    batch_rows: int = 32

    def fit(
        self,
        rows: SparseRows,
        num_rows: int,
        num_outputs: int,
        grad_fn: Callable[[slice, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the first ``num_rows`` rows and return the sorted non-zero features and their weights.

        The weights have shape (outputs, non-zero features). ``grad_fn`` takes a row slice and its scores, and returns
        the gradient of the loss with respect to each score.
        """
        spans = [
            slice(start, min(start + self.batch_rows, num_rows))
            for start in range(0, num_rows, self.batch_rows)
        ]
        batch_features, batches = zip(
            *(_reindex_features(rows, span) for span in spans)
        )
        features, feature_indices = np.unique(
            np.concatenate(batch_features), return_inverse=True
        )
        feature_indices = np.split(
            feature_indices, np.cumsum([len(ids) for ids in batch_features])
        )

        z, sum_sq = np.zeros((2, num_outputs, len(features)))
        for epoch in range(1, self.passes + 1):
            for span, batch, indices in zip(spans, batches, feature_indices):
                batch_z = z[:, indices]
                batch_sum_sq = sum_sq[:, indices]
                weights = self._leader(batch_z, batch_sum_sq, epoch)
                gradient = np.stack(
                    [
                        np.bincount(
                            batch.features,
                            batch.per_entry(score_grad) * batch.values,
                            len(indices),
                        )
                        for score_grad in grad_fn(span, batch.scores(weights)).T
                    ]
                )
                sum_sq[:, indices] = new_sum_sq = batch_sum_sq + gradient**2
                z[:, indices] = (
                    batch_z
                    + gradient
                    - (np.sqrt(new_sum_sq) - np.sqrt(batch_sum_sq))
                    / self.rate
                    * weights
                )

        weights = self._leader(z, sum_sq, self.passes)
        nonzero_mask = weights.any(axis=0)
        return features[nonzero_mask], weights[:, nonzero_mask]

    def _leader(self, z: np.ndarray, sum_sq: np.ndarray, num_epochs: int) -> np.ndarray:
        soft_thresholded = np.clip(z, -num_epochs * self.l1, num_epochs * self.l1) - z
        return soft_thresholded / (
            (self.smoothing + np.sqrt(sum_sq)) / self.rate + num_epochs * self.l2
        )


def _reindex_features(rows: SparseRows, span: slice) -> tuple[np.ndarray, SparseRows]:
    """Return the distinct features of the rows in ``span``, and those rows with features reindexed from zero."""
    offsets = rows.offsets[span.start : span.stop + 1]
    entries = slice(offsets[0], offsets[-1])
    unique_features, local_indices = np.unique(
        rows.features[entries], return_inverse=True
    )
    return unique_features, SparseRows(
        offsets - offsets[0], local_indices.astype(np.int32), rows.values[entries]
    )
