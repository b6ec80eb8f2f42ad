"""drivelake: fleet telemetry on Spark.

Loads CAN-bus and GPS recordings into typed log tables, cuts them into fixed-length
driving segments with speed, position and per-signal statistics, describes and embeds
the segments, and answers similarity searches and time-range lookups. Every operator is
a function from DataFrames to DataFrames, so Catalyst plans each job as one unit.
"""

__version__ = "0.1.0"
