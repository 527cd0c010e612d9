import pytest

from claimsift.operators import lookups


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable size-based broadcasts and partition coalescing so small tables use large-table query plans."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
