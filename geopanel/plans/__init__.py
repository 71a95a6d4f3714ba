"""Runnable jobs: each reads the input tables of a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the Parquet input
tables, and returns a DataFrame; jobs that keep outputs write them under
:func:`geopanel.session.output_dir` first and return what they wrote.
"""
