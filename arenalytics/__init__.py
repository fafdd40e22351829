"""Spark-native analytics for tournament-game telemetry and user acquisition.

The library stages raw client events, install attribution and ad spend, and
builds game, player-day, room and cohort return-on-ad-spend (ROAS) tables,
plus reports, data-quality checks, incremental refreshes and streaming jobs.
Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial (map-side) aggregation before shuffles.
"""

__version__ = "0.1.0"
