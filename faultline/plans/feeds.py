"""Jobs over the stored feed tables: unified events, signals, filters and alarm and probe analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import utc_day
from faultline.operators import correlation as C
from faultline.operators import coverage as V
from faultline.operators import lifecycles as L
from faultline.operators import probes as P
from faultline.operators import reports as R
from faultline.operators import rules
from faultline.operators import ruletable as RT
from faultline.operators.events import normalize_alarm_tags as _normalize_tags
from faultline.operators.events import normalize_event_time as _normalize_time
from faultline.operators.events import unify_events as _unify
from faultline.operators.events import unify_feed
from faultline.plans.signals import fault_signals
from faultline.session import fresh_dir, use_utc
from faultline.sources.tables import read_feed, read_feeds, read_table


def _feeds(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_feeds(spark, tables_dir)


def _alarms(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_feed(spark, tables_dir, S.ZABBIX), read_feed(spark, tables_dir, S.TCI)


def unify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feeds reduced to one event table (feed, time, site, entity, alarm and probe fields)."""
    return _unify(*_feeds(spark, tables_dir))


def store_unified_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the unified event table partitioned by feed and UTC event date; returns it as stored."""
    out_dir = out_dir or fresh_dir(spark, "events")
    events = unify_events(spark, tables_dir).withColumn("event_date", utc_day(F.col("event_time")))
    events.write.mode("overwrite").partitionBy("feed", "event_date").parquet(out_dir)
    return spark.read.schema(events.schema).parquet(out_dir).select(*[n for n, _ in S.EVENT_COLUMNS])


def normalize_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's raw time text, its UTC event time and ISO rendering."""
    z, t, n = _feeds(spark, tables_dir)
    return _normalize_time(z, S.ZABBIX).unionByName(_normalize_time(t, S.TCI)).unionByName(_normalize_time(n, S.NQA))


def normalize_alarm_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both alarm feeds' tags as one map shape."""
    z, t = _alarms(spark, tables_dir)
    return _normalize_tags(z, S.ZABBIX).unionByName(_normalize_tags(t, S.TCI))


def match_fault_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (event, matching fault rule) over the three feeds."""
    return fault_signals(unify_events(spark, tables_dir))


def match_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alarm and matching rule of the stored rule table, which operators change without changing code."""
    zabbix, tci = _alarms(spark, tables_dir)
    alarms = unify_feed(zabbix, S.ZABBIX).unionByName(unify_feed(tci, S.TCI))
    return RT.match_rule_table(alarms, read_table(spark, tables_dir, "fault_rules"))


def filter_zabbix_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring alarms that are creates or closes with a relevant trigger name."""
    z, _ = _alarms(spark, tables_dir)
    return rules.filter_alarms(z, S.ZABBIX)


def filter_tci_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud-infrastructure alarms that are creates or closes with a relevant trigger name."""
    _, t = _alarms(spark, tables_dir)
    return rules.filter_alarms(t, S.TCI)


def filter_alarm_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms of both feeds carrying a relevant tag pair, with the pairs they carry."""
    z, t = _alarms(spark, tables_dir)
    return rules.filter_tags(z, S.ZABBIX).unionByName(rules.filter_tags(t, S.TCI))


def classify_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and fabric probe samples labelled down, up, high or unknown."""
    use_utc(spark)
    return rules.classify_probes(read_feed(spark, tables_dir, S.NQA))


def windowed_fault_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault signals per site, feed, rule and 15-minute UTC window."""
    return C.windowed_counts(match_fault_rules(spark, tables_dir))


def cross_feed_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm signals with the probe-down signals at their site within five minutes."""
    return C.cross_feed(match_fault_rules(spark, tables_dir))


def incident_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault signals per site grouped into incidents split by quiet gaps over ten minutes."""
    return C.incidents(match_fault_rules(spark, tables_dir))


def alarm_correlation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of alarming hosts linked by near-simultaneous signals at one site."""
    return C.fault_clusters(match_fault_rules(spark, tables_dir))


def site_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: alarm creates and closes, fault signals, probe samples and downs.

    Signals are counted per event with the rule array, so the day's summary
    comes from one scan and one aggregation.
    """
    events = unify_events(spark, tables_dir)
    located = events.where(F.col("site").isNotNull() & F.col("event_time").isNotNull())
    alarm = F.col("feed").isin(*S.ALARM_FEEDS)
    action = F.col("zabbix_action")
    out = (located.groupBy("site", utc_day(F.col("event_time")).alias("day"))
           .agg(F.count_if(alarm & (action == "create")).alias("alarm_creates"),
                F.count_if(alarm & (action == "close")).alias("alarm_closes"),
                F.sum(F.size(rules.matched_rules(rules.default_rules()))).cast("bigint").alias("fault_signals"),
                F.count_if(F.col("feed") == S.NQA).alias("probe_samples"),
                F.count_if((F.col("feed") == S.NQA) & (F.col("value") == 0)).alias("probe_down")))
    return out.where((F.col("alarm_creates") + F.col("alarm_closes") + F.col("fault_signals")
                      + F.col("probe_samples") + F.col("probe_down")) > 0)


def _cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifecycles(L.alarm_actions(*_alarms(spark, tables_dir)))


def alarm_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alarm problem's first create, its close and the time between."""
    return _cycles(spark, tables_dir)


def open_alarms_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm problems still open at the latest event time seen, with their age."""
    z, t = _alarms(spark, tables_dir)
    actions = L.alarm_actions(z, t)
    as_of = actions.select(F.max("event_time")).scalar()
    return L.open_at(L.lifecycles(actions), as_of)


def orphan_alarm_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm problems closed but never seen created."""
    return L.orphan_closes(L.alarm_actions(*_alarms(spark, tables_dir)))


def alarm_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: problems closed, mean and longest recovery time, problems still open."""
    return L.duration_stats(_cycles(spark, tables_dir))


def flapping_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose alarm problems open three or more times within one UTC hour."""
    return L.flapping(_cycles(spark, tables_dir))


def alarm_state_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current state of every alarm problem, merged into a stored state table.

    The stored alarm feeds form one delivery, merged into the state table by
    (feed, event_id): new problems are inserted, known ones updated, and rows
    already seen are not counted again, so replaying a delivery leaves the
    table unchanged. Later deliveries and the stream job use the same merge.
    """
    from faultline.streaming.upsert import merge_batch, next_version, read_state
    z, t = _alarms(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "alarm-state")
    delivery = L.state_facts(z, S.ZABBIX).unionByName(L.state_facts(t, S.TCI))
    merge_batch(spark, delivery, next_version(spark, f"{out_dir}/state"), f"{out_dir}/state", f"{out_dir}/seen")
    return read_state(spark, f"{out_dir}/state").select(*L.STATE_COLUMNS)


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm creates per feed, site, UTC day and severity."""
    return R.severity_distribution(R.alarm_view(*_alarms(spark, tables_dir)))


def maintenance_alarm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm creates per feed, site and UTC day, split by host maintenance."""
    return R.maintenance_report(R.alarm_view(*_alarms(spark, tables_dir)))


def distinct_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct alarming hosts per feed, site and UTC day."""
    return R.distinct_hosts_estimate(R.alarm_view(*_alarms(spark, tables_dir)))


def trigger_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trigger id with its names, first and last sighting and host count."""
    return R.trigger_catalog(R.alarm_view(*_alarms(spark, tables_dir)))


def tag_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag pair used by alarms with its row and problem counts."""
    return R.tag_inventory(R.tag_rows(*_alarms(spark, tables_dir)))


def top_noisy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts per site creating the most alarms."""
    return R.top_hosts(R.alarm_view(*_alarms(spark, tables_dir)))


def frequent_trigger_names_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger names behind at least 1% of alarm creates."""
    return R.frequent_trigger_names(R.alarm_view(*_alarms(spark, tables_dir)))


def alarm_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgements and other updates of alarm problems, with parsed times."""
    return R.update_history(*_alarms(spark, tables_dir))


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings and distinct values of every scalar column of the three feeds."""
    z, t, n = _feeds(spark, tables_dir)
    return (R.field_profile(z, S.FEED_TABLES[S.ZABBIX]).unionByName(R.field_profile(t, S.FEED_TABLES[S.TCI]))
            .unionByName(R.field_profile(n, S.FEED_TABLES[S.NQA])))


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return P.counted_samples(read_feed(spark, tables_dir, S.NQA))


def probe_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of down samples per probe path as outage intervals."""
    return P.outages(_samples(spark, tables_dir)).select(*P.PATH, "outage_start", "outage_end", "down_samples")


def site_downtime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day how long any probe path was down, and how many at once, for service-level reports."""
    return V.site_downtime(_samples(spark, tables_dir))


def _alarm_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    zabbix, tci = _alarms(spark, tables_dir)
    return unify_feed(zabbix, S.ZABBIX).unionByName(unify_feed(tci, S.TCI))


def unalarmed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe outages during which no fault rule raised an alarm at the site: gaps in the monitoring."""
    return V.unalarmed_outages(_samples(spark, tables_dir), fault_signals(_alarm_events(spark, tables_dir)))


def backtest_fault_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule of the stored rule table with how often its alarms coincide with probes that are down, to decide which to keep."""
    probes = unify_feed(read_feed(spark, tables_dir, S.NQA), S.NQA)
    return V.backtest_rules(_alarm_events(spark, tables_dir), fault_signals(probes), read_table(spark, tables_dir, "fault_rules"))


def probe_availability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe path and UTC day: samples, downs and the share up."""
    return P.availability_daily(_samples(spark, tables_dir))


def probe_path_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe path and UTC hour: samples, downs, ping statistics and high values."""
    return P.hourly_stats(_samples(spark, tables_dir))


def current_probe_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each probe path's latest state and, if down, since when."""
    return P.current_status(_samples(spark, tables_dir))


def probe_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each probe path's values."""
    return P.value_quantiles(_samples(spark, tables_dir))


def probe_value_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping samples scored against their path's learned baseline (median and MAD)."""
    samples = _samples(spark, tables_dir)
    return P.score_pings(samples, P.fit_ping_baseline(samples))


def source_trigger_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals meeting all relevant-field conditions of their feed at once (action, trigger name, tags)."""
    events = unify_events(spark, tables_dir)
    matched = rules.match_rules(events, rules.description_conditions(),
                                keep=("feed", "zabbix_action", "site", "entity", "event_id", "event_time"))
    return matched.select("feed", "rule", "zabbix_action", "site", "entity", "event_id", "event_time")


def probe_high_latency_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings far above what is usual on their own probe path, as fault signals."""
    return P.high_latency_signals(_samples(spark, tables_dir))


def alarm_flap_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fault signal per rule for each burst of a flapping alarm."""
    return L.suppress_flaps(unify_events(spark, tables_dir))


def site_signal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter hours in which a site's fault signals jump far above their level of the day before."""
    return C.site_anomalies(match_fault_rules(spark, tables_dir))


def root_cause_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts and probe paths that tend to fail shortly before others at their site."""
    return C.leaders(match_fault_rules(spark, tables_dir))
