"""Standard runs: every job and report, configured with its usual parameters and the tables of one data folder.

Each run is a function of ``(spark, data_folder)`` that returns a DataFrame and treats the data folder as
read-only. For file-based jobs, the archived raw input is restored to a scratch folder. These jobs write their
tables there and return the stored output.

A ``.sql`` file next to a run computes the same result in DuckDB SQL, as an independent check.
"""
