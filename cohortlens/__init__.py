"""Customer unit economics on Spark.

Cohort retention, revenue retention, CAC payback, survival curves, lifetime
value, bootstrap intervals, what-if scenarios and segment findings, computed
as Spark DataFrame jobs over a customer table and a monthly revenue table.
"""

__version__ = "0.1.0"
