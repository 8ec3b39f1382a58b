"""moraflow: instalment-receivables and collections analytics on Spark.

Every job is a function from DataFrames to DataFrames.  Jobs never read the
wall clock; the business date and run instant come from a :class:`RunClock`.
"""

from moraflow.policy import Policy, RunClock

__all__ = ["Policy", "RunClock"]
