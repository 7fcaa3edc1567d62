"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def small_batches(settings):
    """Limit Arrow batches to a few rows so that groups span batch boundaries, as they do in large tasks."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
