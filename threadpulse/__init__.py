"""threadpulse: trend detection over timestamped discussion text, built on Spark.

Posts and comments become documents; documents become weekly term counts; each
frequent term's weekly series is split into trend, season and residual; weeks
whose residual spikes are reported as bursts and traced back to the threads
behind them.  Around that core sit ingestion (dump lines, landed CSV rows,
daily extracts), activity profiles, series diagnostics, TF-IDF keywords, topic
models, clustering and a title-similarity graph.  Every operator takes and
returns Spark DataFrames.
"""

__all__ = ["config", "session"]
