"""Reports, grouped by business area.

Each report is a function of a :class:`reamwise.model.Model` returning a lazy
DataFrame.  Where a report's result can be stated in plain SQL, the module
also holds that statement as a ``*_SQL`` constant over the raw tables; the
tests run it in DuckDB and compare.
"""
