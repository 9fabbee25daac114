"""Jobs and reports, grouped by topic.

Each is a function that takes ``(spark, tables_dir)``, runs on the tables in that directory and
returns its result. An adjacent ``.sql`` file of the same name holds the reference query for tests.
"""
