"""Alarm problems that stay open for longer than late data is waited for."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from faultline import schemas as S
from faultline.plans.streams import stream_alarm_lifecycles
from faultline.sources.topics import Transport, read_topic
from faultline.streaming.stateful import LIFECYCLE_OUT, PROBLEM_GROUPS, alarm_lifecycles, current_lifecycles

START = datetime(2026, 3, 2)


def _message(event_id: int, action: str, hours: float, host: str = "h1") -> tuple:
    """A made-up monitoring alarm that arrives at the time it is dated."""
    at = START + timedelta(hours=hours)
    text = dict.fromkeys(["event_url", "zabbix_environment", "zabbix_site", "host_ip", "trigger_name", "trigger_description", "event_update_datetime",
                          "event_update_message", "event_update_action", "event_recovery_datetime"], "")
    record = text | {"zabbix_action": action, "host_in_maintenance": False, "host_name": host, "trigger_id": 1, "event_id": event_id, "event_tags": {},
                     "event_datetime": at.isoformat() + "Z", "event_nseverity": 1, "action_datetime": at.isoformat() + "Z"}
    return None, json.dumps(record).encode(), "netmon.alarms.zabbix", 0, int(hours * 100) * 100 + event_id, at, 0


def test_lifecycles_over_many_deliveries(spark, scratch):
    deliveries = [
        [_message(1, "create", 0), _message(2, "create", 0.5), _message(2, "close", 1)],
        [_message(3, "create", 9), _message(5, "close", 9)],
        # Problem 2 is created again long after its close: the first opening counts, with the least host name.
        [_message(4, "create", 17), _message(2, "create", 17, "h0"), _message(2, "close", 18)],
        [_message(1, "close", 22), _message(3, "close", 40)],
    ]
    topic = f"{scratch}/topic"
    for rows in deliveries:
        spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        alarm_lifecycles(read_topic(spark, Transport("parquet", topic)), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    found = current_lifecycles(spark.read.schema(LIFECYCLE_OUT).parquet(f"{scratch}/out")).collect()
    hours = lambda t: None if t is None else (t - START).total_seconds() / 3600
    at_once = stream_alarm_lifecycles(spark, "", f"{scratch}/at-once", Transport("parquet", topic)).collect()
    assert set(at_once) == set(found)
    assert {r.event_id: (r.host_name, hours(r.opened), hours(r.closed)) for r in found} == {
        1: ("h1", 0, 22), 2: ("h0", 0.5, 1), 3: ("h1", 9, 40), 4: ("h1", 17, None)}


def test_state_is_kept_for_groups_of_problems_and_released(spark, scratch):
    problems = range(3 * PROBLEM_GROUPS)
    deliveries = [[_message(n, "create", n / 900) for n in problems], [_message(n, "close", 5 + n / 900) for n in problems if n % 3], [_message(9999, "create", 48)],
                  [_message(n, "close", 50) for n in [*problems[::3], 9999]], [_message(10000, "create", 90)]]
    kept = []
    for rows in deliveries:
        spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        query = alarm_lifecycles(read_topic(spark, Transport("parquet", f"{scratch}/topic")), f"{scratch}/out", f"{scratch}/cp")
        query.awaitTermination()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert len(problems) / 4 < kept[0] <= PROBLEM_GROUPS and kept[-1] == 1
    found = {r.event_id: (r.opened, r.closed) for r in current_lifecycles(spark.read.schema(LIFECYCLE_OUT).parquet(f"{scratch}/out")).collect()}
    at = lambda hours: START + timedelta(hours=hours)
    assert found == {n: (at(n / 900), at(5 + n / 900) if n % 3 else at(50)) for n in problems} | {9999: (at(48), at(50)), 10000: (at(90), None)}
