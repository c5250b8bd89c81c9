"""Predefined pipelines over a directory of tables (see :class:`tickframe.sources.tables.Tables`).

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write files use a scratch
directory under ``spark.checkpoint.dir`` and return the written data. To keep the files, call the
job in :mod:`tickframe.jobs` or :mod:`tickframe.streaming` with your own paths.
"""
