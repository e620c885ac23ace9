"""Predefined queries over a directory of campaign tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Modules named ``<topic>_sql`` provide
equivalent DuckDB SQL where possible, and the tests compare the results of the two.
"""
