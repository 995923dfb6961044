"""pluvia: weather-series analytics as composable Spark DataFrame jobs.

The package loads and validates per-city weather observations, rolls them up
to daily series, builds model features, trains and runs forecasters, maps the
results onto a grid and produces the reports a forecasting service shows.

Modules
-------
functions   column expressions (parsing, clamping, bands, formatting)
sources     table access, CSV upload and export parsing, writers
operators   DataFrame -> DataFrame building blocks
plans       end-to-end jobs over a folder of tables
streaming   Structured Streaming variants of the ingest and roll-up jobs
"""

__version__ = "0.1.0"
