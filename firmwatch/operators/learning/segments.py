"""Segment officers by portfolio size and outcome, e.g. ordinary directors, professionals, those with many failures."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.ranking import rank_top_n
from firmwatch.session import checkpoint, run_concurrently

NUM_SEGMENTS = 5

# k-means only finds a local optimum, so the best of several restarts is kept.
NUM_RESTARTS = 4

_MAX_ITERATIONS = 50
_MEAN_COPIES = 20

_FEATURE_EXPRESSIONS = {
    "log_companies": "log10(total_companies)",
    "insolvent_share": "insolvent_companies / total_companies",
    "dissolved_share": "dissolved_companies / total_companies",
}


def segment_directors(
    directors: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Return each officer who has at least one company, with their three features and k-means ``segment``.

    Most officers share a few feature vectors, so the model is fitted on the distinct points, weighted by officer count.
    """
    points = checkpoint(
        directors.filter("total_companies > 0").selectExpr(
            "officer_id",
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
        )
    )
    feature_columns = list(_FEATURE_EXPRESSIONS)
    distinct_points = checkpoint(
        points.groupBy(feature_columns)
        .agg(F.expr("count(*) AS officers"))
        .sortWithinPartitions(feature_columns)
    )
    num_points, num_officers = distinct_points.selectExpr(
        "count(*)", "sum(officers)"
    ).first()
    if num_points <= num_segments:
        point_segments = rank_top_n(
            distinct_points, feature_columns, num_segments
        ).selectExpr(*feature_columns, "int(position) - 1 AS segment")
        return points.join(F.broadcast(point_segments), feature_columns).select(
            *points.columns, "segment"
        )

    # Spark's k-means initialisation ignores weights, so replicate high-weight points and split the weight across copies.
    weighted_points = distinct_points.withColumn(
        "copies",
        F.expr(f"ceil({_MEAN_COPIES * num_points} * (officers / {num_officers}))"),
    ).selectExpr(
        *feature_columns,
        "officers / copies AS weight",
        "explode(sequence(1, copies)) AS copy",
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model = _fit_best_kmeans(
        assembler.transform(weighted_points), num_segments, num_restarts
    )
    return model.transform(assembler.transform(points)).drop("features")


def _fit_best_kmeans(
    weighted_points: DataFrame, num_segments: int, num_restarts: int
) -> KMeansModel:
    # Each initialisation step adds at least one centre, so k - 1 steps yield k centres even with few points.
    make_kmeans = partial(
        KMeans,
        k=num_segments,
        initSteps=num_segments - 1,
        weightCol="weight",
        predictionCol="segment",
    )
    fit_tasks = (
        partial(make_kmeans(seed=seed, maxIter=_MAX_ITERATIONS).fit, weighted_points)
        for seed in range(num_restarts)
    )
    return min(
        run_concurrently(weighted_points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
