"""Reports and jobs built from the operators.

Functions named after a report take DataFrames and return a DataFrame. The
matching ``*_job(spark, tables_dir)`` function loads the input tables from a
folder of Parquet files and runs the report over them.
"""
