"""railspark: Spark jobs for passenger-rail ticketing data.

Timetables, rolling stock, seats, bookings, fares and payments are read from
Parquet under a declared schema and processed with DataFrame operators:
workload lookups, reports, integrity checks, schema upgrades, table snapshots,
metric time series and Structured Streaming jobs over the booking feed.
"""

__version__ = "0.1.0"
