"""Bike-share trip and station warehouse built from Spark DataFrame operators.

Monthly trip files and a daily station feed are loaded, cleaned (time zones,
daylight-saving repair, shortened station ids, duplicate deliveries), kept as
partitioned tables with a type-2 station history, and published as a star
schema with station-flow and hourly-demand reports, all guarded by data checks.
"""

__version__ = "0.1.0"
