"""Jobs: each reads the input tables from a data folder, composes operators and
returns (and where its purpose says so, writes) a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
"""
