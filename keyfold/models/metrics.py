"""Reporting of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from keyfold.sources.store import Draft

logger = logging.getLogger(__name__)


def report_metrics(draft: Draft, metrics: DataFrame) -> None:
    """Log a single row of metrics and store it under ``metrics`` in the commit metadata."""
    draft.note["metrics"] = metrics.first().asDict()
    logger.info("%s: %s", draft.note["job"], draft.note["metrics"])
