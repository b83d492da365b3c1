"""authtrail: fleet-scale analysis of Windows authentication evidence on Spark.

Every operator is a plain function from DataFrames to DataFrames, so jobs compose
with ``DataFrame.transform`` and Catalyst sees one declarative plan end to end.
"""

__version__ = "0.1.0"
