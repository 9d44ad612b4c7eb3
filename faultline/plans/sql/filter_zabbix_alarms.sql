-- Monitoring alarms that are creates or closes with a relevant trigger name.
SELECT * FROM zabbix_events WHERE zabbix_action IN ('create', 'close') AND (
  trigger_name LIKE '%Unavailable by ICMPping%' ESCAPE '\' OR trigger_name LIKE 'Unavailable by ZabbixProxyPortCheck' ESCAPE '\'
  OR trigger_name LIKE 'Internet NQA Target not reachable from%' ESCAPE '\')
