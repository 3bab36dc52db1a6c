import pytest


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr("recoup.llm.balanced.BROADCAST_BYTES", -1)


@pytest.fixture
def pseudonym_key(monkeypatch):
    # Dummy key for tests only.
    monkeypatch.setenv("RECOUP_PSEUDONYM_KEY", key := "a key that only tests use")
    return key.encode()
