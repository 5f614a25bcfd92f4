"""paystar: a payment-transaction warehouse built on Spark DataFrames.

The package turns raw mobile-money transactions (batch CSV exports and JSON
message streams) into a checked staging view, a star schema with dense
surrogate keys, per-account fraud histories and time-partitioned marts.

Layout:

- ``paystar.schemas``     column names, types and accepted values
- ``paystar.session``     session settings and shared storage locations
- ``paystar.functions``   column expressions (label decoding, parsing, JSON)
- ``paystar.sources``     readers and writers (landed files, CSV, tables, layouts)
- ``paystar.operators``   DataFrame-to-DataFrame transformations
- ``paystar.plans``       whole jobs that chain operators over the input tables
- ``paystar.streaming``   Structured Streaming publishers and subscribers
"""

__version__ = "0.1.0"
