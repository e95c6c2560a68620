"""Fit logistic regression models that can be serialised to executors regardless of session state."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from firmwatch.session import new_scratch_dir


def fit_without_summary(
    estimator: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit the estimator and return the model without its training summary.

    The summary references the session and is serialised with the model, but a session that has observed metrics, as
    the silver build does, cannot be serialised. Saving and reloading keeps the coefficients and drops the summary.
    """
    model_path = new_scratch_dir(training.sparkSession)
    estimator.fit(training).save(model_path)
    return LogisticRegressionModel.load(model_path)
