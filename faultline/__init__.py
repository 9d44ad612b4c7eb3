"""faultline: network-monitoring event pipelines on Apache Spark.

The library turns three monitoring feeds (monitoring alarms, cloud
infrastructure alarms and network probe samples) into typed, validated
Spark tables, picks out fault signals with configurable rules, and
derives alarm, probe and traffic analytics from them. It also makes
repeatable synthetic feeds from JSON templates and moves records through
envelope files and message topics, in batch and as Structured Streaming
jobs.

Every function takes and returns Spark DataFrames and is built from
built-in Spark SQL expressions, so Catalyst plans it and the work stays
inside the JVM.
"""

__version__ = "0.1.0"
