"""Whole jobs and reports. Every public function here takes
``(spark, data_dir)``, reads the landed tables from ``data_dir`` and returns
a DataFrame; jobs that write do so under the session's checkpoint root."""
