"""wordloom: corpus-scale text analytics on Spark SQL and MLlib.

Jobs take DataFrames and return DataFrames. Scalar text steps are Column
expressions (``wordloom.functions``), corpus jobs are DataFrame operators
(``wordloom.operators``), ready-made queries over a folder of Parquet tables
live in ``wordloom.plans``, and incremental/streaming jobs in
``wordloom.streaming``.
"""

__version__ = "0.1.0"
