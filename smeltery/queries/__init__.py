"""Predefined queries over a landing archive, each a function of ``(spark, data_dir)``.

Reports, audits and models read the archive directly. The other queries replay the archive's
deliveries through the jobs into a new scratch lake and return the stored results.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
