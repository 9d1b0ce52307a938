"""gearwatch: vehicle telemetry analytics on Apache Spark.

Cars publish JSON sensor readings (speed, rpm, engaged gear) onto a topic.
gearwatch decodes those messages, enriches them with the fleet, model and
colour dimensions, derives the gear each car should be in, flags readings that
combine high speed, high rpm and the wrong gear, and summarises the alerts over
event-time windows. Every step is a DataFrame -> DataFrame function, so the
same code runs on batch tables and on Structured Streaming sources.

Layout:

- ``functions``: column expressions (JSON codec, event time, the alert rule).
- ``operators``: DataFrame transformations (decode, enrich, detect, summarise,
  data-quality reports, fleet analytics, synthesis of load-test data).
- ``sources``: tables, dimensions and topics (Kafka or a folder of files).
- ``streaming``: the long-running jobs and their checkpointed sinks.
- ``plans``: named end-to-end jobs that read a folder of tables.
"""

__version__ = "0.1.0"
