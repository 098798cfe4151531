import pytest

from tests.helpers import LARGE_DATA_SETTINGS, settings


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing, with input splits sized for long texts."""
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": "1m"}
    ):
        yield
