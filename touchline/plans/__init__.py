"""Job entry points. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take an `output_dir`. If it is omitted, tables are written to a scratch directory that is
deleted when the application exits. Jobs given a `feature_table`, the path of a table written by `match_features`,
read it instead of recomputing the features from the matches.

Each `<name>_sql` module holds single-node reference queries (DuckDB dialect) for the module `<name>`,
which the tests use to verify its results.
"""
