"""Queries and jobs over the planning tables.

Each public function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. Jobs additionally write their outputs
under the session's shared folder. Module-level ``*_SQL`` constants state the
same results in plain SQL over the tables (registered as views under their
names); the test suite compares the two.
"""
