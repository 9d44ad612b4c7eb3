"""Publishing again only what a topic lacks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from faultline.plans.generation import read_envelope_files, republish_lost_records
from faultline.sources.topics import Transport, read_topic, write_topic


def test_only_lost_records_are_published(spark, scratch):
    # Made-up records: written differently in file and topic, repeated, and one that only the topic has.
    documents = {"a": '{"x": [{"k": 1, "l": "é"}, {"k": 2}, {"k": 2}, {"k": [1, 2]}]}', "b": '{"x": [{"k": 2}], "y": [{"k": 2}, null, "t"]}'}
    files = [(p, None, len(t), t.encode()) for p, t in documents.items()]
    spark.createDataFrame(files, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{scratch}/envelope_files.parquet")
    topic = Transport("parquet", f"{scratch}/topic")
    sent = ['{"l":"\\u00e9", "k":1}', '{ "k": 2 }', '{"k":2}', '{"k":[2,1]}', '"t"']
    write_topic(spark.createDataFrame([(None, m) for m in sent], "key string, value string"), topic, "netmon.events")
    lost = republish_lost_records(spark, scratch, topic, out_dir=f"{scratch}/run")
    assert sorted((r["path"], r["envelope_key"], r["position"]) for r in lost.collect()) == [("a", "x", 3), ("b", "x", 0), ("b", "y", 0), ("b", "y", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/run/report").collect()] == [(8, 4, 4)]
    assert republish_lost_records(spark, scratch, topic).count() == 0


def test_stored_files(spark, sf0001, scratch):
    records = read_envelope_files(spark, sf0001)
    topic = Transport("parquet", f"{scratch}/topic")
    write_topic(records.where("position % 10 > 0").select(F.lit("k").alias("key"), F.col("record").alias("value")), topic, "netmon.events")
    republish_lost_records(spark, sf0001, topic)
    same = lambda df, c: Counter(r[0] for r in df.select(F.to_json(F.parse_json(F.col(c).cast("string")))).collect())
    assert same(read_topic(spark, topic, streaming=False), "value") == same(records, "record")
