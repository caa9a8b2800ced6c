"""Session options sized from the input volume."""

from __future__ import annotations

from ledgerline.session import PARTITION_BYTES, recommended_conf


def test_width_follows_the_input():
    small = recommended_conf(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = recommended_conf(100 * 2**40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.session.timeZone"] == "UTC"
