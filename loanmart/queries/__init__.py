"""Predefined queries: functions that take `(spark, data_dir)` and run a job on the input tables.

Queries use the defaults in `loanmart.policy` and write any output to a scratch directory that
lasts for the lifetime of the application. For custom parameters or persistent output, call the
underlying operators and jobs directly.

Queries that can be expressed in SQL have a `.sql` file of the same name in their package.
"""
