"""Record-maker jobs: check specs, generate feeds, write and read envelope files, publish."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import generate as G
from faultline.operators.messages import UNKNOWN, parse_feed_messages, with_route
from faultline.functions.times import utc_day
from faultline.operators.events import unified_columns
from faultline.operators.scenarios import SAMPLES, incident_records
from faultline.operators.traffic import lost_records
from faultline.operators.typedfeeds import typed_spec
from faultline.session import fresh_dir, temporary_setting, use_utc
from faultline.sources import envelopes as E
from faultline.sources.largefiles import read_large_envelopes
from faultline.sources.tables import read_feed, read_table
from faultline.sources.topics import Transport, read_topic, write_topic

DEFAULT_SEED = 42
#: The spec that holds each feed's example record.
TEMPLATES = {S.ZABBIX: "Zabbix_events", S.TCI: "TCI", S.NQA: "nqa_raw"}
GENERATED_SCHEMA = "feed string, record_id bigint, record string"
DRAW_SCHEMA = "feed string, field string, row_id bigint, value string"


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_specs")


def _union(spark: SparkSession, frames, schema: str) -> DataFrame:
    frames = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def validate_feed_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec's validity, the reasons it is rejected, and the spec keys the template lacks."""
    return G.validate_specs(_specs(spark, tables_dir))


def expand_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``amount`` copies of each feed's template, with every default value."""
    templates = G.load_templates(spark, _specs(spark, tables_dir))
    return _union(spark, [G.template_rows(spark, t) for t in templates], "feed string, row_id bigint, record string")


def sample_field_values(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The value drawn from each pool field for every generated row of every valid feed."""
    specs = G.load_specs(spark, _specs(spark, tables_dir))
    return _union(spark, [G.pool_draws(spark, s, seed) for s in specs], DRAW_SCHEMA)


def random_epoch_field(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                       now_us: int | None = None) -> DataFrame:
    """Random epoch-millisecond times of every RAND_TIME_MILLI field of every generated row."""
    specs = G.load_specs(spark, _specs(spark, tables_dir))
    now_us = G.now_micros() if now_us is None else now_us
    frames = [G.token_draws(spark, s, G.RAND_TIME_MILLI, seed, now_us) for s in specs]
    return _union(spark, frames, "feed string, field string, row_id bigint, value bigint")


def random_iso_time_field(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                          now_us: int | None = None) -> DataFrame:
    """Random UTC ISO times of every RAND_TIME_ISO8601 field of every generated row."""
    specs = G.load_specs(spark, _specs(spark, tables_dir))
    now_us = G.now_micros() if now_us is None else now_us
    return _union(spark, [G.token_draws(spark, s, G.RAND_TIME_ISO8601, seed, now_us) for s in specs], DRAW_SCHEMA)


def generated_records(spark: SparkSession, specs_df: DataFrame, seed: int = DEFAULT_SEED,
                      now_us: int | None = None) -> tuple[list[G.FeedSpec], DataFrame]:
    """The valid specs and all their records (feed, record_id, record)."""
    specs = G.load_specs(spark, specs_df)
    now_us = G.now_micros() if now_us is None else now_us
    return specs, _union(spark, [G.generate_feed(spark, s, seed, now_us) for s in specs], GENERATED_SCHEMA)


def generate_feed_files(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                        rows_per_file: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Generate every valid feed and write it as envelope documents, one folder per feed.

    Invalid specs are rejected before any generation starts. Returns the
    generated records; the documents go under ``out_dir`` (a fresh folder in
    the shared folder by default), replacing earlier output.
    """
    return _write_feeds(spark, _specs(spark, tables_dir), seed, rows_per_file, out_dir)


def generate_weighted_feeds(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, rows_per_file: int = 10000,
                            out_dir: str | None = None) -> DataFrame:
    """Generate every valid feed with values as uneven as in real feeds, from weighted pools.

    Fields without a weighted pool are as in :func:`generate_feed_files`.
    """
    specs = G.with_weighted_pools(G.load_specs(spark, _specs(spark, tables_dir)), read_table(spark, tables_dir, "field_pools"))
    return _written_feeds(spark, specs, seed, rows_per_file, out_dir)


def build_typed_feed_tables(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Store each valid feed's records as a table with typed columns, derived from the user's template and pools.

    The tables go to ``<feed>.parquet`` under ``out_dir`` (a fresh folder in the shared folder by default). Returns each
    column's type and its table's number of rows.
    """
    out_dir, now_us, out = out_dir or fresh_dir(spark, "typed"), G.now_micros(), []
    for spec in G.load_specs(spark, _specs(spark, tables_dir)):
        typed, columns = typed_spec(spec)
        path = f"{out_dir}/{spec.feed}.parquet"
        with temporary_setting(spark, "spark.sql.caseSensitive", "true"):  # names may differ only by case
            G.generate_feed(spark, typed, seed, now_us).select(F.from_json("record", columns).alias("r")).select("r.*").write.mode("overwrite").parquet(path)
            rows = spark.read.schema(columns).parquet(path).count()
        out += [(spec.feed, c.name, i, c.dataType.simpleString(), rows) for i, c in enumerate(columns)]
    return spark.createDataFrame(out, "feed string, field string, position bigint, data_type string, rows bigint")


def _write_feeds(spark: SparkSession, specs_df: DataFrame, seed: int, rows_per_file: int, out_dir: str | None) -> DataFrame:
    return _written_feeds(spark, G.load_specs(spark, specs_df), seed, rows_per_file, out_dir)


def _written_feeds(spark: SparkSession, specs: list[G.FeedSpec], seed: int, rows_per_file: int, out_dir: str | None) -> DataFrame:
    now_us = G.now_micros()
    records = _union(spark, [G.generate_feed(spark, s, seed, now_us) for s in specs], GENERATED_SCHEMA)
    out_dir = out_dir or fresh_dir(spark, "generated")
    for spec in specs:
        E.write_envelopes(spark, records.where(F.col("feed") == spec.feed), f"{out_dir}/{spec.feed}",
                          f"{spec.feed}_generated", rows_per_file)
    return records


def read_spec_folder(spark: SparkSession, folder: str, feeds: Iterable[str], amount: int) -> DataFrame:
    """The specs of the chosen feeds from a folder that holds ``<feed>.json`` and ``<feed>_field.json`` for each.

    A missing file stops the job with an error that names it.
    """
    def text(name: str) -> str:
        return spark.read.text(f"{folder}/{name}", wholetext=True).agg(F.coalesce(F.max("value"), F.lit(""))).first()[0]

    rows = [(feed, text(f"{feed}.json"), text(f"{feed}_field.json"), amount, None, None) for feed in feeds]
    return spark.createDataFrame(rows, "feed string, template string, field_spec string, amount bigint, "
                                       "period_start timestamp, period_end timestamp")


def generate_from_spec_folder(spark: SparkSession, folder: str, feeds: Iterable[str] = ("nqa_raw", "TCI", "Zabbix_events"),
                              amount: int = 1, seed: int = DEFAULT_SEED, rows_per_file: int = 10000,
                              out_dir: str | None = None) -> DataFrame:
    """Generate ``amount`` records of each chosen feed from template and field files, as envelope documents.

    The files are read before anything is generated. Returns the records; see :func:`generate_feed_files`.
    """
    use_utc(spark)
    return _write_feeds(spark, read_spec_folder(spark, folder, feeds, amount), seed, rows_per_file, out_dir)


def generate_incident_scenarios(spark: SparkSession, tables_dir: str, incidents: int = 10_000, start: datetime = datetime(2026, 3, 2, tzinfo=UTC),
                                end: datetime = datetime(2026, 3, 16, tzinfo=UTC), seed: int = DEFAULT_SEED,
                                rows_per_file: int = 10000, out_dir: str | None = None) -> DataFrame:
    """Generate incidents that show in all three feeds at once, as known answers for correlation jobs.

    Returns each record with its incident. The envelope documents, one folder per feed under ``out_dir`` (a fresh
    folder in the shared folder by default), don't tell the incident.
    """
    specs = _specs(spark, tables_dir).where(F.col("feed").isin(*TEMPLATES.values()))
    found = {t.feed: t for t in G.load_templates(spark, specs)}
    missing = sorted(set(TEMPLATES.values()) - set(found))
    if missing:
        raise ValueError(f"no usable template for {', '.join(missing)}")
    templates = {feed: found[name] for feed, name in TEMPLATES.items()}
    records = incident_records(spark, templates, incidents, start, end, seed)
    out_dir = out_dir or fresh_dir(spark, "incidents")
    for feed, name in TEMPLATES.items():
        per_incident = SAMPLES if feed == S.NQA else 2
        rows = records.where(F.col("feed") == name).select((F.col("incident") * per_incident + F.col("position")).alias("record_id"), "record")
        E.write_envelopes(spark, rows, f"{out_dir}/{name}", f"{name}_generated", rows_per_file)
    return records


def tci_records(tci: DataFrame) -> DataFrame:
    """Cloud alarms as JSON records: the 18 fields in wire order, nulls written as null."""
    value = F.to_json(F.struct(*[F.col(n) for n, _ in S.TCI_FIELDS]), {"ignoreNullFields": "false"})
    return tci.select("event_id", value.alias("record"))


def write_envelope_files(spark: SparkSession, tables_dir: str, rows_per_file: int = 1000,
                         out_dir: str | None = None) -> DataFrame:
    """The cloud alarm feed as envelope documents of at most ``rows_per_file`` records, in event id order.

    Returns (shard, position, record) as written.
    """
    use_utc(spark)
    records = tci_records(read_feed(spark, tables_dir, S.TCI))
    placed = E.rank_records(records, [F.col("event_id").asc_nulls_last(), F.col("record").asc()], rows_per_file)
    out_dir = out_dir or fresh_dir(spark, "envelopes")
    E.write_envelopes(spark, placed, out_dir, "TCI_generated", rows_per_file, order="rank")
    return placed.select("shard", "position", "record")


def _envelope_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "envelope_files").select(*E.BINARY_FILE_COLUMNS)


def read_envelope_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable envelope document: path, envelope_key, position, record."""
    return E.read_envelopes(_envelope_files(spark, tables_dir))


def unreadable_envelope_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope files that cannot be read, with the reason."""
    return E.unreadable_files(_envelope_files(spark, tables_dir))


def load_whole_feed_documents(spark: SparkSession, folder: str, out_dir: str | None = None, glob: str = "*.json") -> DataFrame:
    """Load feeds that were written as one JSON document each, however large the documents are.

    The records go to ``records`` and the files that can't be read, with the reason, to ``unreadable_files`` under
    ``out_dir`` (a fresh folder in the shared folder by default). Returns the records: path, envelope_key, position, record.
    """
    out_dir = out_dir or fresh_dir(spark, "documents")
    records, unreadable = read_large_envelopes(spark, folder, glob)
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/unreadable_files")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records")


def publish_feed_files(spark: SparkSession, tables_dir: str, topic: str = "netmon.events", key: str = "test",
                       transport: Transport | None = None) -> DataFrame:
    """Publish every record of the envelope files as one keyed message on a shared topic.

    Returns the published messages with where each came from. Delivery is
    waited for, and a failed delivery fails the job. Unreadable files publish
    nothing and are listed, with the reason, beside the run's output.
    """
    files = _envelope_files(spark, tables_dir)
    messages = E.read_envelopes(files).select(
        F.lit(topic).alias("topic"), F.lit(key).alias("key"), F.col("record").alias("value"),
        F.col("path").alias("source_path"), "envelope_key", "position")
    run_dir = fresh_dir(spark, "publish")
    transport = transport or Transport("parquet", f"{run_dir}/topics")
    write_topic(messages, transport)
    E.unreadable_files(files).write.mode("overwrite").parquet(f"{run_dir}/unreadable_files")
    return messages


def republish_lost_records(spark: SparkSession, tables_dir: str, transport: Transport, topic: str = "netmon.events", key: str = "test",
                           out_dir: str | None = None) -> DataFrame:
    """Publish the records of the envelope files that never reached the topic, and only those.

    A second run publishes nothing. ``report`` under ``out_dir`` (a fresh folder in the shared folder by default) tells how
    many records were found, present and published. Returns the published records with where each came from.
    """
    out_dir = out_dir or fresh_dir(spark, "republish")
    messages = read_topic(spark, transport, [topic], streaming=False)
    # The decision is stored before anything is published, as publishing changes the topic that it rests on.
    lost_records(E.read_envelopes(_envelope_files(spark, tables_dir)), messages).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    lost = records.where("lost").drop("lost")
    published = write_topic(lost.select(F.lit(topic).alias("topic"), F.lit(key).alias("key"), F.col("record").alias("value")), transport, counted=(topic,))
    (records.agg(F.count(F.lit(1)).alias("found"), F.count_if(~F.col("lost")).alias("present")).withColumn("published", F.lit(published[topic]))
     .write.mode("overwrite").parquet(f"{out_dir}/report"))
    return lost


def convert_envelopes_to_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Envelope records routed to their feed, typed, and stored as one table per feed.

    Each feed's table holds all of its wire fields and is partitioned by UTC
    event date; unroutable records and unreadable files are set aside with
    their path. Returns the routed records with their unified columns.
    """
    files = _envelope_files(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "converted")
    # The records feed four outputs; fix them once in the shared folder.
    records = E.read_envelopes(files).checkpoint()
    coords = ["path", "envelope_key", "position"]
    routed = with_route(_as_messages(records)).select(
        F.col("topic").alias("path"), "envelope_key", F.col("offset").alias("position"), "feed", "reason",
        F.col("value").cast("string").alias("record"))
    routed.where(F.col("feed") == F.lit(UNKNOWN)).drop("feed").write.mode("overwrite").parquet(f"{out_dir}/unroutable")
    E.unreadable_files(files).write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    result = []
    for feed in S.FEEDS:
        typed = _typed_records(records, feed)
        unified = unified_columns(feed, F.col)
        table = typed.withColumn("event_date", utc_day(unified["event_time"]))
        table.drop("corrupt").write.mode("overwrite").partitionBy("event_date").parquet(
            f"{out_dir}/{S.FEED_TABLES[feed]}")
        result.append(typed.select(*coords, F.lit(feed).alias("feed"), "corrupt",
                                   *[unified[c].alias(c) for c in ("event_time", "site", "entity", "event_id",
                                                                   "trigger_name", "zabbix_action", "metrictype",
                                                                   "value")]))
    return reduce(DataFrame.unionByName, result)


def _as_messages(records: DataFrame) -> DataFrame:
    # Records in the message layout, so routing and parsing treat them as message values.
    return records.select(F.col("path").alias("topic"), F.lit(None).cast("int").alias("partition"),
                          F.col("position").alias("offset"), "envelope_key",
                          F.col("record").cast("binary").alias("value"))


def _typed_records(records: DataFrame, feed: str) -> DataFrame:
    """Envelope records of one feed with typed wire fields and ``corrupt``, keeping their coordinates."""
    typed = parse_feed_messages(_as_messages(records), feed, keep=("topic", "envelope_key", "offset"))
    return typed.withColumnRenamed("topic", "path").withColumnRenamed("offset", "position")
