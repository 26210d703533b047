"""Event-time analytics for a shop's behaviour, access, login and order events on Spark.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), Structured Streaming forms
(``streaming``) and ready-made jobs that compose them (``plans``).
"""

__version__ = "0.1.0"
