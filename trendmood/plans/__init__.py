"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It binds operators, jobs and streams to the tables in
that directory and is self-contained, including any training. Anything it writes, such as a model, a result table or
quarantined records, goes to a new directory under ``spark.checkpoint.dir``.
"""
