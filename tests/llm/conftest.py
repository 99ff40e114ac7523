"""Fixtures for the corpus tests."""

import pytest

from panelcast.operators.lookups import BROADCAST_LIMIT
from tests.support import session_conf


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with both the default plan and the large-input plan (no broadcasts, many batches)."""
    large_input_conf = {
        BROADCAST_LIMIT: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_conf(spark, large_input_conf if request.param == "salted" else {}):
        yield
