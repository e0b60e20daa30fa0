import pytest

from demandlake.llm.support import joins


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use fewer shuffle partitions, as task startup dominates these small, multi-stage jobs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the join strategy used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
