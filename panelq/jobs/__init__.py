"""Jobs: each query of the library bound to a tables folder.

A job takes a SparkSession and the folder holding the panel and its side
tables (`demand_enriched`, `zone_lookup`, `fault_plans`, `panel_contract`,
one `<name>.parquet` each) and returns a DataFrame.  Jobs that must leave
tables or documents behind take an output folder; without one they write
under a fresh folder inside `spark.checkpoint.dir`.

Where a job's result can be stated in SQL, the SQL is kept beside it as a
constant (DuckDB dialect, over views named after the tables); the tests
compare the two.
"""
