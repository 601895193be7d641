"""fleetpulse: speed alerts over vehicle telemetry, as Spark DataFrame jobs.

The library turns raw speed readings (JSON records from a telemetry topic, or a
typed readings table) into instant and average speed alerts, on stored tables
and on Structured Streaming sources.  Every step is a plain function from
DataFrame to DataFrame; the ``plans`` and ``streaming`` packages wire the steps
into end-to-end jobs that read their inputs from paths given by the caller.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
