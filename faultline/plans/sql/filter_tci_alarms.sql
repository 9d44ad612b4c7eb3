-- Cloud alarms that are creates or closes with a relevant trigger name.
SELECT * FROM tci_events WHERE zabbix_action IN ('create', 'close') AND (
  trigger_name LIKE 'is Unavailable by ICMPping' ESCAPE '\' OR trigger_name LIKE 'Zabbix agent on%compute%' ESCAPE '\')
