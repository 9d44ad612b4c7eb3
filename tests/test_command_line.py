"""Jobs started from the command line."""

from __future__ import annotations

import pytest

from faultline.__main__ import main


def test_job_reads_the_topic_it_is_given(spark, scratch):
    rows = [("a.topic", 0, i, b"k", b'{"metrictype": "x"}') for i in range(3)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary").write.parquet(f"{scratch}/topic")
    main(["route_messages", "no-tables", f"{scratch}/out", "--source", "parquet", "--source-path", f"{scratch}/topic"])
    assert [(r["topic"], r["feed"]) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("a.topic", "nqa")] * 3


@pytest.mark.parametrize("arguments", [["trigger_catalog", "t", "o", "--out-dir", "d"], ["reprocess_topic_period", "t", "o"],
                                       ["route_messages", "t", "o", "--source", "kafka", "--source-option", "subscribe"]])
def test_wrong_settings_stop_before_the_job(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
