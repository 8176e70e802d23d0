"""Jobs: each loads the tables of one folder and runs an operator at the configured clock.

Every job has the signature ``job(spark, tables_dir)`` and returns a
DataFrame; jobs that also write (snapshots, reports, state) take the output
folder from an argument or, when none is given, from the session's shared
work folder.  Next to a job whose result plain SQL can state, a constant
``*_SQL`` holds that SQL (DuckDB dialect) over the same tables at the
snapshot clock; the tests compare the two.
"""
