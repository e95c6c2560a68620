"""Fixed parameters for the predefined queries. Production runs pass their own values to the jobs."""

from datetime import date

from pyspark.sql import SparkSession

from firmwatch.plans.book import TableCatalog
from firmwatch.session import new_scratch_dir

AS_OF = date(2026, 7, 21)
SAMPLE_SEED = "sample-seed-v1"

# This salt is public and provides no privacy protection. Use it only with synthetic data.
EXAMPLE_SALT = "test-salt"


def create_book(spark: SparkSession, data_dir: str) -> TableCatalog:
    """Create a table catalog over the input tables in ``data_dir``, with a new, empty warehouse."""
    return TableCatalog(spark, data_dir, new_scratch_dir(spark), AS_OF)
