"""Market-regime analytics on Spark.

Cleans landed quote records and provider responses into typed quotes, computes
per-symbol returns, rolling volatility and rolling z-scores, combines them into
a weighted score and regime label per minute, and builds report tables: ranked
contributions, regime spans and cumulative returns by asset bucket.

Modules:
    config     score parameters, labels and bucket rules
    schemas    declared schemas of every table
    session    session defaults and the shared work folder
    functions  column expressions (JSON fields, ISO times, labels)
    sources    table readers, writers and topic connectors
    operators  DataFrame -> DataFrame operators
    plans      jobs that read a folder of tables, run operators and write outputs
    streaming  Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
