"""orderlens: order, catalogue, event-log and service-metric analytics as Spark jobs.

Every operator is a plain function from DataFrames to a DataFrame.  Operators never
collect data to the driver; they declare a plan and let Catalyst and adaptive query
execution pick joins, shuffles and partition sizes.
"""

__version__ = "0.1.0"
