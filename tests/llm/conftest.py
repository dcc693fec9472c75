"""Fixtures for the corpus operators."""

import pytest

from placewise.llm import batches
from placewise.operators import skew


@pytest.fixture(autouse=True)
def small_batches(configure, monkeypatch):
    """Reduce batch sizes so that even small tables span multiple Arrow batches and slices."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    configure("spark.sql.shuffle.partitions", 3)
    monkeypatch.setattr(batches, "SLICE_BYTES", 40_000)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Force the join strategies used for tables that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(skew.HOT_KEY_ROWS_SETTING, 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", 0)
