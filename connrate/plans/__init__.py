"""Batch jobs, grouped by topic.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write tables or models also take ``output_dir``. If it is omitted, the job is a trial run:
it writes to a scratch directory under ``spark.checkpoint.dir``, kept until the application exits.
"""
