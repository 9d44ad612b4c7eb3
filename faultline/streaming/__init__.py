"""Structured Streaming jobs: the same operators on live topics, with checkpoints.

Every job takes a streaming DataFrame of messages (Kafka or a file source in
the Kafka layout), a sink folder and a checkpoint folder, and returns the
started query. File sinks record committed batches in their metadata log, so
a restart neither loses nor repeats rows.
"""
