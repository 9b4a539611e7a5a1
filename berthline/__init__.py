"""Port calls from AIS vessel positions, built on Spark DataFrames.

The package lands daily AIS feed files, cleans and deduplicates the
reports, flags impossible jumps and shared vessel ids, matches positions to
port geofences and groups them into visits and port calls, with data
quality checks and profiling reports alongside.
"""

from berthline.params import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
