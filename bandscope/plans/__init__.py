"""Published jobs.

Every job is a function ``job(spark, base_dir, ...)`` that reads the input
tables under ``base_dir`` and returns its result as a DataFrame.  Jobs that
publish a table also write it (see :mod:`bandscope.sinks.tables`) and return
the published copy.
"""
