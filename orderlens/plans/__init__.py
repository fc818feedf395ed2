"""Ready-to-run jobs: each reads the shop tables from a folder and runs one operator
with the shop's standard parameters.  Every job takes ``(spark, tables_dir)``."""
