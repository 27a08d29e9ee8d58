"""Batch jobs, organized into one subpackage per subject area.

Every job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that can be
expressed in SQL have a ``.sql`` file of the same name alongside them; see ``statements``.
"""
