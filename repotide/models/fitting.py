"""Convergence checks for iterative model fitting."""

import warnings

from pyspark.ml import Model

MAX_ITERATIONS = 100


def warn_if_max_iter_reached(model: Model) -> None:
    """Warn if a newly fitted model reached its iteration limit and may not have converged."""
    summary = model.summary
    iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if iterations >= model.getMaxIter():
        warnings.warn(
            f"{type(model).__name__} was stopped by max_iterations={iterations}",
            stacklevel=2,
        )
