"""Road-traffic telemetry on Apache Spark: replay, streaming statistics, lookups and analysis."""

__version__ = "0.1.0"
