"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

A plan reads the landed tables of ``data_dir`` with declared schemas, composes
operators, and returns the result lazily; jobs that must write tables write
them under the session's checkpoint folder and return what they read back.
"""
