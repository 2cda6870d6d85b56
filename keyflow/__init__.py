"""keyflow: keyed, windowed and record-dataset jobs on Spark DataFrames.

Operators take DataFrames plus column names or Columns and return DataFrames,
so they compose with ``DataFrame.transform``. Keys, event time, windows and
panes are ordinary columns. Nothing is collected to the driver.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
