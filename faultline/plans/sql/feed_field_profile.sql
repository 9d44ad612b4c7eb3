-- Nulls, empty strings and distinct values of every scalar feed column.
WITH zabbix_events_text AS (SELECT COLUMNS(* EXCLUDE (event_tags))::VARCHAR FROM zabbix_events),
tci_events_text AS (SELECT COLUMNS(* EXCLUDE (event_tags))::VARCHAR FROM tci_events),
nqa_raw_text AS (SELECT COLUMNS(*)::VARCHAR FROM nqa_raw)
SELECT 'zabbix_events' AS table_name, column_name, count(*) AS rows, count(*) - count(cell) AS nulls,
       count(*) FILTER (WHERE cell = '' AND column_name IN ('event_url', 'zabbix_environment', 'zabbix_site', 'zabbix_action', 'host_name', 'host_ip', 'trigger_name', 'trigger_description', 'event_datetime', 'event_update_datetime', 'event_update_message', 'event_update_action', 'event_recovery_datetime', 'action_datetime')) AS empty, count(DISTINCT cell) AS distinct_values
FROM zabbix_events_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN ("event_url", "zabbix_environment", "zabbix_site", "zabbix_action", "host_in_maintenance", "host_name", "host_ip", "trigger_id", "trigger_name", "trigger_description", "event_id", "event_datetime", "event_nseverity", "event_update_datetime", "event_update_message", "event_update_action", "event_recovery_datetime", "action_datetime"))
GROUP BY column_name
UNION ALL
SELECT 'tci_events' AS table_name, column_name, count(*) AS rows, count(*) - count(cell) AS nulls,
       count(*) FILTER (WHERE cell = '' AND column_name IN ('zabbix_environment', 'event_url', 'zabbix_action', 'zabbix_site', 'trigger_name', 'trigger_description', 'event_update_message', 'event_update_action', 'event_datetime', 'event_update_datetime', 'event_recovery_datetime', 'host_name', 'host_ip')) AS empty, count(DISTINCT cell) AS distinct_values
FROM tci_events_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN ("zabbix_environment", "event_url", "zabbix_action", "zabbix_site", "host_in_maintenance", "trigger_id", "trigger_name", "trigger_description", "event_nseverity", "event_id", "event_update_message", "event_update_action", "event_datetime", "event_update_datetime", "event_recovery_datetime", "host_name", "host_ip"))
GROUP BY column_name
UNION ALL
SELECT 'nqa_raw' AS table_name, column_name, count(*) AS rows, count(*) - count(cell) AS nulls,
       count(*) FILTER (WHERE cell = '' AND column_name IN ('metrictype', 'metric', 'tenantId', 'destination_ip', 'vrf', 'source_ip', 'dc')) AS empty, count(DISTINCT cell) AS distinct_values
FROM nqa_raw_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN ("interval", "metrictype", "metric", "tenantId", "destination_ip", "vrf", "source_ip", "dc", "timestamp", "value"))
GROUP BY column_name
