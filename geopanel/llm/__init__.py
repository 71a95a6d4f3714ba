"""Operators that prepare text for training language models, on Spark.

Deduplication, fingerprints, tokenizing, classifiers, packing, exact vector
search and web-archive derivatives.  Every operator takes DataFrames and
returns a DataFrame; :mod:`geopanel.llm.jobs` applies them to a folder of
Parquet tables.
"""
