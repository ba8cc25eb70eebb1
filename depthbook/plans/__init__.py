"""Ready-to-run jobs and reports over a folder of recorded tables.

Each public function takes a SparkSession and the folder holding the Parquet
tables (``frames``, ``apply_times``, ``log_lines``, ``metric_samples``,
``instruments``, ``venues``) and returns a DataFrame. Jobs that write output
also take an output folder, or use the session's shared scratch folder.
"""
