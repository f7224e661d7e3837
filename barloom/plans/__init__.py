"""Predefined analyses. Each plan takes a Spark session and a data directory and returns a DataFrame.

Plans only select the tables, dates and settings; operators and jobs implement the logic. Anything a plan writes goes
to a new directory under ``spark.checkpoint.dir``. Plans expressible in SQL have an equivalent query in ``sql/``.
"""
