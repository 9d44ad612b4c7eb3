"""Mending quarantined messages."""

from __future__ import annotations

import json
from datetime import datetime

from faultline.plans import topics

# A made-up probe message and ways in which it can be wrong.
PROBE = {"interval": 60, "metrictype": "CPENqaProbe", "metric": "Average", "tenantId": "t", "destination_ip": "d", "vrf": "v", "source_ip": "s",
         "dc": "dc-a", "timestamp": 1772500000000, "value": 0}
CHANGES = [{}, {"value": "12"}, {"value": "-3", "new": 1}, {"value": " 12"}, {"value": "12\n"}, {"value": "1.5"}, {"value": 1.5}, {"value": True},
           {"value": "9223372036854775808"}, {"interval": "60", "vrf": 5}, {"extra": None}, {"value": "9223372036854775807", "timestamp": "1772500000001"}]


def test_only_sure_repairs_are_made(spark, scratch):
    texts = [json.dumps(PROBE | c).encode() for c in CHANGES] + [b"{bad", None, b"{}"]
    rows = [(None, t, "netmon.events", 0, i, datetime(2026, 3, 3), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").write.parquet(
        f"{scratch}/monitor_messages.parquet")
    for _ in range(2):  # a rerun adds nothing
        found = topics.recover_quarantined_messages(spark, scratch, f"{scratch}/out")
        assert {r["offset"]: (r["value"], r["repairs"]) for r in found.collect()} == {
            1: (12, ["type:value"]), 2: (-3, ["extra:new", "type:value"]), 10: (0, ["extra:extra"]),
            11: (2**63 - 1, ["type:timestamp", "type:value"])}
        events = [r["offset"] for r in spark.read.parquet(f"{scratch}/out/events").collect()]
        left = spark.read.parquet(f"{scratch}/out/quarantine").collect()
        assert sorted(events) == [0, 1, 2, 10, 11] and sorted(events + [r["offset"] for r in left]) == list(range(len(texts)))
        assert {r["offset"]: r["value"] and bytes(r["value"]) for r in left} == {r["offset"]: texts[r["offset"]] for r in left}
