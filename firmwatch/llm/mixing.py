"""Mix sources to target weights using Pareto order sampling, in pure Spark SQL.

A source upsampled 2.4 times contributes two guaranteed copies of every document. The remaining 0.4 is a sample with a
fixed word budget. Each document has an inclusion probability ``p`` and a uniform draw ``u``; documents are ranked by
``(u / (1 - u)) / (p / (1 - p))`` and selected in ascending rank order until the budget is reached (Rosén, 1997).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.llm.frames import checkpoint_and_cleanup
from firmwatch.operators.ranking import with_position
from firmwatch.operators.skew import broadcast_if_small

# Adds a ``weight`` column to a DataFrame of (source, source_size).
Weighting = Callable[[DataFrame], DataFrame]

ADDED_COLUMNS = ("size", "source_size", "target", "inclusion_probability", "copies")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A null-safe join key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` to the sources round-robin, in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = with_position(sources, [F.asc_nulls_last("source")])
        return ordered.withColumn(
            "weight", F.lit(list(weights))[(F.col("position") - 1) % len(weights)]
        )

    return assign_weights


def named_weights(weights: dict[str, float], default_weight: float = 0.0) -> Weighting:
    """Assign weights by source name; each unlisted source, including the null source, gets ``default_weight``."""
    weight_map = F.create_map(
        *(
            F.lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` of each document to include in the mix, along with the sampling statistics.

    ``size`` is a document's word count and ``source_size`` is the total for its ``source``; null is treated as its own
    source. The budget, ``share`` times the total word count, is allocated to sources by weight. Each ``target`` is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the other sources by weight.
    Each source's output differs from its target by at most half the size of its longest document.

    ``priority`` computes a document's relative ``inclusion_probability`` from its size and any other column. By
    default, short documents are less likely to be sampled than long ones. A document with a null or zero priority gets
    only the guaranteed copies, and one with no words gets none. Sampling hashes the seed, id and text, so it is
    deterministic and handles null ids. Duplicate rows, like any rows with tied ranks, are kept or dropped together.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    sized_docs = documents.drop(*ADDED_COLUMNS).select(
        "*", F.explode(F.array(word_count)).alias("size")
    )
    candidates = sized_docs.select(
        F.struct("*").alias("document"),
        F.expr(_SOURCE_KEY),
        "source",
        "size",
        F.greatest(
            F.nanvl(priority(F.col("size")).cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("priority"),
        F.expr(
            f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52} AS draw"
        ),
    )

    doc_stats = checkpoint_and_cleanup(candidates.drop("document"))
    quotas = checkpoint_and_cleanup(
        _compute_quotas(doc_stats, weighting, share, max_copies)
    )
    rank_cutoffs = _compute_rank_cutoffs(
        _with_pareto_rank(doc_stats.drop("source"), quotas)
    )
    ranked = _with_pareto_rank(
        candidates.drop("source"),
        checkpoint_and_cleanup(quotas.join(rank_cutoffs, "source_key", "left")),
    )
    return ranked.selectExpr(
        "document.*",
        "source_size",
        "target",
        "inclusion_probability",
        "if(size > 0, certain + CAST(coalesce(rank <= last_rank, false) AS INT), 0) AS copies",
    )


def replicate_documents(mix_df: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times and drop the columns added by ``mix_sources``."""
    return mix_df.withColumn(
        "copies", F.explode(F.array_repeat("copies", "copies"))
    ).drop(*ADDED_COLUMNS)


def _compute_quotas(
    doc_stats: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Split each source's target into guaranteed full copies (``certain``) and a ``quota`` of words to sample."""
    sources = doc_stats.groupBy("source").agg(
        F.expr("sum(size) AS source_size"),
        F.expr("count(*) AS documents"),
        # Sum as decimal because a floating-point sum depends on row order.
        F.expr(
            "CAST(sum(CAST(priority * size AS DECIMAL(38, 9))) AS DOUBLE) AS priority_mass"
        ),
    )
    sources = checkpoint_and_cleanup(
        weighting(sources).withColumn(
            "weight", F.expr("greatest(CAST(weight AS DOUBLE), 0D)")
        )
    )
    words_per_weight = _solve_water_filling(sources, share, max_copies)
    return (
        sources.withColumn(
            "target",
            F.least(
                F.col("weight") * words_per_weight,
                F.col("source_size") * float(max_copies),
            ),
        )
        .withColumn(
            "certain",
            F.expr("CAST(coalesce(floor(try_divide(target, source_size)), 0) AS INT)"),
        )
        .selectExpr(
            _SOURCE_KEY,
            "source_size",
            "target",
            "certain",
            "target - certain * source_size AS quota",
            "priority_mass",
            "ceil(sqrt(documents)) AS bins",
        )
    )


def _solve_water_filling(sources: DataFrame, share: float, max_copies: int) -> float:
    """Return the words per unit of weight at which the capped targets sum to the budget.

    Each iteration redistributes the excess from capped sources to the rest, until no more sources reach their cap.
    """
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        capacity = F.col("source_size") * max_copies
        is_capped = F.col("weight") * words_per_weight >= capacity
        num_uncapped, uncapped_weight, remaining_budget = sources.agg(
            F.count_if(~is_capped),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _with_pareto_rank(candidates: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add the Pareto ``rank``, which is null for documents that cannot be sampled.

    Probabilities are capped just below 1 so that even the most likely documents have distinct ranks.
    """
    probability_sql = "coalesce(try_divide(quota * priority, priority_mass), 0D)"
    return (
        candidates.join(broadcast_if_small(quotas), "source_key")
        .withColumn(
            "inclusion_probability",
            F.expr(f"if(size > 0, least({probability_sql}, 1 - 1e-12), 0D)"),
        )
        .withColumn(
            "rank",
            F.try_divide(_odds(F.col("draw")), _odds(F.col("inclusion_probability"))),
        )
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff: the last rank for which at least half of that rank's words fit in the quota.

    To avoid sorting a whole source, its n ranks are bucketed into about sqrt(n) ordered bins. Cumulative bin totals
    locate the bin where the quota is reached, and only that bin is sorted.
    """
    # Scaling by the source's overall sampling odds spreads the ranks about as evenly as the uniform draws.
    scaled_rank = F.col("rank") * _odds(F.col("quota") / F.col("source_size"))
    binned = ranked.filter("rank IS NOT NULL").withColumn(
        "bin", F.floor(F.col("bins") * (1 - 1 / (1 + scaled_rank)))
    )

    def with_preceding_words(order_col: str, df: DataFrame) -> DataFrame:
        running_total = F.sum("words").over(
            Window.partitionBy("source_key").orderBy(order_col)
        )
        return df.withColumn("before", running_total - F.col("words"))

    bin_totals = binned.groupBy("source_key", "quota", "bin").agg(
        F.expr("sum(size) AS words"), F.expr("max(rank) AS rank")
    )
    bins = checkpoint_and_cleanup(
        with_preceding_words("bin", bin_totals).filter("before < quota")
    )
    boundary_bins = bins.filter("before + words > quota").selectExpr(
        "source_key", "bin", "quota - before AS room"
    )
    rank_groups = binned.join(
        broadcast_if_small(boundary_bins), ["source_key", "bin"]
    ).groupBy("source_key", "room", "rank")
    within_quota = with_preceding_words(
        "rank", rank_groups.agg(F.expr("sum(size) AS words"))
    ).filter("before + words / 2 <= room")
    selected = within_quota.unionByName(
        bins.filter("before + words <= quota"), allowMissingColumns=True
    )
    return selected.groupBy("source_key").agg(F.expr("max(rank) AS last_rank"))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
