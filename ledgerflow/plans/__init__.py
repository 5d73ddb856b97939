"""Runnable jobs and reports: each reads the detail tables from a folder and returns a DataFrame.

Every public function here takes (spark, folder) where `folder` holds the
detail tables as `<name>.parquet`, applies the standard reporting parameters
(the first quarter of 2018 and its months), and returns the result lazily.
"""
