"""Jobs and reports, organized into one package per data domain.

In each package, ``queries`` runs them against a directory of input tables as functions of
``(spark, data_dir)``, and ``sql`` provides the equivalent DuckDB reference SQL for the tests.
"""
