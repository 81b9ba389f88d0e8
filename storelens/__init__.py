"""storelens: marketplace behaviour analytics and catalog classification on Spark.

Every operator is a function from DataFrames to a DataFrame; the ``*_job``
functions in :mod:`storelens.plans` load the tables from a folder and run a
whole report.
"""

__version__ = "0.1.0"
