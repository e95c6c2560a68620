"""Machine learning queries. Results depend on training, so tests use held-out accuracy instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators.learning import segments
from firmwatch.plans import assess
from firmwatch.queries.settings import create_book


def disclosure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manual labels and predict disclosure probabilities for each accounts text."""
    return assess.train_warning_classifier(create_book(spark, data_dir))


def accounts_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manual labels and predict the accounts kind of each text."""
    return assess.train_kind_classifier(create_book(spark, data_dir))


def insolvency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each enriched company's probability of having an insolvency record from its other risk signals."""
    return assess.train_insolvency_model(create_book(spark, data_dir))


def director_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment officers by portfolio size and outcome."""
    return segments.segment_directors(
        create_book(spark, data_dir)["director_network_risk"]
    )
