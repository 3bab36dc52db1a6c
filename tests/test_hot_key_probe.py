"""Test that hot keys are detected without scanning every file of a large table."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recoup.operators.joins import (
    SALT_BUCKETS_PER_PARTITION,
    estimate_salt_buckets,
    num_shuffle_partitions,
)
from tests.metrics import measure_io

FILES, ROWS_PER_FILE = 400, 2000
SPREAD_KEY, CLUSTERED_KEY = -1, -2


@pytest.fixture
def facts(spark, tmp_path, monkeypatch):
    """Build a skewed fact table with two hot keys.

    One accounts for 25% of each small file. The other accounts for 20% of the table, in a single large file.
    """
    monkeypatch.setattr("recoup.operators.joins.PROBE_FILES", 100)
    rng = np.random.default_rng(0)
    table_dir = tmp_path / "facts"
    table_dir.mkdir()
    small_file_keys = np.where(
        np.arange(ROWS_PER_FILE) % 4,
        rng.integers(0, 200, (FILES, ROWS_PER_FILE)),
        SPREAD_KEY,
    )
    for file_index, keys in enumerate(
        [*small_file_keys, np.full(small_file_keys.size // 4, CLUSTERED_KEY)]
    ):
        pq.write_table(
            pa.table({"id": keys, "amount": rng.random(len(keys))}),
            table_dir / f"{file_index}.parquet",
        )
    return (
        spark.read.parquet(str(table_dir))
        .selectExpr("id AS install_pk", "amount")
        .filter("amount >= 0")
    )


def estimate_hot_key_shares(facts):
    salt_buckets = estimate_salt_buckets(facts, "install_pk")
    return {
        key: count / num_shuffle_partitions(facts) / SALT_BUCKETS_PER_PARTITION
        for key, count in salt_buckets.items()
    }


def test_detects_spread_and_clustered_hot_keys_from_file_sample(spark, facts, tmp_path):
    hot_key_shares = {}
    metrics = measure_io(
        spark, tmp_path, lambda: hot_key_shares.update(estimate_hot_key_shares(facts))
    )
    assert hot_key_shares == pytest.approx(
        {SPREAD_KEY: 0.2, CLUSTERED_KEY: 0.2}, abs=0.12
    )
    assert metrics.read < 0.5 * facts.count()


def test_joined_input_is_probed_without_file_sampling(spark, facts):
    joined = facts.join(
        spark.range(CLUSTERED_KEY, 200).toDF("install_pk"), "install_pk"
    )
    assert estimate_hot_key_shares(joined) == pytest.approx(
        {SPREAD_KEY: 0.2, CLUSTERED_KEY: 0.2}, abs=0.03
    )
