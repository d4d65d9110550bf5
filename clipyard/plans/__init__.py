"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; each package lists its jobs
in ``__all__``. A job that writes tables also takes ``out_dir``, the root of a ``TableStore``.
Rerunning a job with the same ``out_dir`` resumes it, so use a new directory for a different job or
new input.
"""
