-- Every message with key and value decoded as UTF-8 text (null when not valid UTF-8).
SELECT topic, "partition", "offset", "timestamp", TRY(decode(key)) AS key, TRY(decode(value)) AS value FROM monitor_messages
