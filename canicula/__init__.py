"""canicula: extreme-event detection for gridded daily climate series on Spark.

An *event* is a maximal run of consecutive days on which a series' value is at
or above a threshold (a per-series percentile, a fixed value, or a stored
baseline), lasting at least a minimum number of days.  Each series is one
variable at one grid cell, optionally for one ensemble member.  The package
turns observation tables into event days, per-series metrics (frequency,
duration, intensity) and partitioned result tables, all as lazy DataFrame
plans that Spark distributes by series key.
"""

__version__ = "0.1.0"
