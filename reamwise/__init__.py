"""reamwise: Spark analytics for a seller of paper and office supplies.

The library reads the company's raw operational tables (accounts, sales reps,
the order feed, web visits, surveys and support tickets), cleans them with
Spark jobs, and builds sales, customer, employee and satisfaction reports as
lazy DataFrames.  Every report is a function of a :class:`reamwise.model.Model`
(or of ``(spark, path)`` through :mod:`reamwise.jobs`) and runs unchanged on a
laptop or a cluster.
"""

from reamwise.model import Model

__all__ = ["Model"]
