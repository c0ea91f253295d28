"""Column functions: UTC dates, money conversion and cents keys."""

from __future__ import annotations

import datetime as dt

from fjordfolio.functions import to_nok


def test_to_nok_rules(spark):
    rows = [(10.0, "NOK", 11.0, 120.0), (10.0, "USD", 11.0, 120.0), (1200.0, "KRW", 11.0, 120.0),
            (10.0, "usd", 11.0, 120.0), (10.0, "EUR", 11.0, 120.0), (10.0, "USD", None, None),
            (10.0, "KRW", 11.0, 0.0), (10.0, None, 11.0, 120.0)]
    df = spark.createDataFrame(rows, "p double, c string, u double, k double")
    got = [r[0] for r in df.select(to_nok("p", "c", "u", "k")).collect()]
    assert got == [10.0, 110.0, 10.0, None, None, None, None, None]


def test_cluster_sessions_need_shared_folders():
    import pytest
    from fjordfolio.session import require_shared_folders
    require_shared_folders("local[4]", {"warehouse": "file:/tmp/x"})
    require_shared_folders("yarn", {"warehouse": "hdfs://x/y", "checkpoints": "/shared"})
    for folder in (None, "file:/tmp/x"):
        with pytest.raises(ValueError, match="share"):
            require_shared_folders("yarn", {"warehouse": folder})
