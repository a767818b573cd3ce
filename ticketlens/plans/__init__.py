"""Runnable jobs.

Every public function in the job modules takes a SparkSession and ``data_dir``, the directory of raw
tables, and returns a DataFrame. Jobs that write also take ``work_dir``, their ``Workspace``
directory; pass the same one to successive runs to resume work and reuse models.
"""
