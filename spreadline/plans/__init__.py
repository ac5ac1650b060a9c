"""Predefined queries over an archive, a directory containing the tables of `sources.archive`.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write tables
or models put them under `out_dir`, which defaults to scratch space. If a query can be expressed in
plain SQL, `sql/<query>.sql` holds the equivalent statement and the tests compare the two. For
estimates, models and results checked within a tolerance, `sql/exact` computes the reference values.
"""
