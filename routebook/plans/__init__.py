"""Batch jobs, grouped by subject area.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame.
Date-dependent jobs take a ``run``, and jobs that write output take an ``output_dir``. Jobs that can be
expressed in SQL have an equivalent ``NAME.sql`` file alongside them.
"""
