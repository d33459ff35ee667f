import random

import pytest

from pollhouse.session import session_config


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    config = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_config(spark, config):
        yield
