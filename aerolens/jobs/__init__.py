"""End-to-end batch jobs.

Each module has a ``run_*`` entry point that takes input and output paths, and a ``(spark, data_dir)``
wrapper that runs it on a directory of tables and returns the written output.
"""
