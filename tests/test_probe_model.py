"""The probe baseline model flags injected spikes on held-out samples and little else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faultline.operators import probes as P


def test_anomaly_model_held_out_accuracy(spark):
    rng = random.Random(1)
    base = 1772500000000
    train, test = [], []
    for p in range(4):
        normal = 2 + p * 3
        for i in range(400):
            row = (f"t{p}", "v", "s", "d", base + i * 60000, max(1, int(rng.gauss(normal, 1))))
            (train if i < 300 else test).append(row)
    spikes = [(f"t{p}", "v", "s", "d", base + (500 + i) * 60000, 10 * (2 + p * 3) + 30) for p in range(4) for i in range(5)]
    schema = "tenantId string, vrf string, source_ip string, destination_ip string, timestamp long, value long"
    baseline = P.fit_ping_baseline(P.counted_samples(spark.createDataFrame(train, schema)))
    scored = P.score_pings(P.counted_samples(spark.createDataFrame(test + spikes, schema)), baseline).collect()
    spike_times = {(r[0], r[4]) for r in spikes}
    flagged = {(r.tenantId, int(r.event_time.timestamp() * 1000)) for r in scored if r.anomalous}
    caught = len(flagged & spike_times)
    false_alarms = len(flagged - spike_times)
    assert caught == len(spike_times)
    assert false_alarms <= 0.01 * len(test)


def test_lower_median_is_exact(spark):
    rng = random.Random(2)
    values = {"small": [1, 1, 2, 9], "even": [5, 6], "one": [2**62 + 1], "wide": [rng.randrange(1, 10 ** rng.randrange(1, 18)) for _ in range(999)],
              "close": [10**12 + rng.randrange(50) for _ in range(500)]}
    rows = [(k, v) for k, found in values.items() for v in found]
    counts = spark.createDataFrame(rows, "k string, value long").groupBy("k", "value").agg(F.count("*").alias("n"))
    found = {r["k"]: r["baseline"] for r in P.lower_medians(counts, ["k"]).collect()}
    assert found == {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}
