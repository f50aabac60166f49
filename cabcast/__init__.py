"""cabcast: trip analytics and zone-demand forecasting on Apache Spark.

The library turns raw taxi-trip exports and landed trip messages into
cleaned pickup events, per-zone 15-minute demand, exact lag features,
MLlib demand models, streaming forecasts and exploration reports.  Every
operator is a function from DataFrames (and parameters) to a lazy
DataFrame, so Catalyst plans the whole flow up to its sink.

Layout:

* ``cabcast.functions`` - column expressions (time, grid, codec, buckets).
* ``cabcast.sources`` - readers that apply explicit schemas once.
* ``cabcast.operators`` - DataFrame -> DataFrame operators.
* ``cabcast.plans`` - end-to-end jobs (training, replay, reports, backfill).
* ``cabcast.streaming`` - the Structured Streaming forecaster.
"""

__version__ = "0.1.0"
