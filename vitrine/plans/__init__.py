"""Entry points that run the jobs and reports on a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Those that write
output also accept ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The input directory is never modified.
"""
