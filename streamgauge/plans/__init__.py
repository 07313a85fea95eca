"""Predefined jobs that run on a directory of archived tables.

Every public function in a `jobs` module here takes `(spark, data_dir)` and returns a DataFrame.
Jobs that write tables do so in a new directory under `spark.checkpoint.dir`, and return the data
read back from it. The `.sql` files next to each module are DuckDB reference queries; the tests
compare their results with the job output.
"""
