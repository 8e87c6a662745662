"""Structured Streaming jobs.

``start_*`` functions take streaming DataFrames and an output directory. The checkpoint is stored in that
directory, so restarting with the same one resumes the job. ``stream_*`` functions that take
``(spark, data_dir)`` replay stored tables through the job and return the final result.
"""
