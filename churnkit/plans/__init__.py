"""Jobs: each reads the tables of one dataset folder and returns (and, where the
job owns a table, writes) a DataFrame.  Every job takes ``(spark, tables_dir)``."""
