"""timeclerk: time-and-attendance analytics on Spark.

Reads badge-reader exports, shift rosters, monthly leave grids and the driver
list; validates and cleans them, keeping rejected rows with reasons; and
computes integrated daily swipes, gap-filled attendance calendars, night-meal
allowances and leave deductions as DataFrame operators.
"""

__version__ = "0.1.0"
