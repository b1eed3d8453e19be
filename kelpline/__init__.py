"""Kelp-forest transect analytics on Apache Spark.

``plans`` and ``streaming`` contain the jobs, which take a session and a data directory. Jobs are composed
from ``sources`` (reading and writing), ``operators`` and ``learning`` (DataFrame to DataFrame) and
``functions`` (Column to Column).
"""

__version__ = "0.1.0"
