"""Reports and jobs, organized by domain.

Each job is a ``function(spark, data_dir)`` that reads its input tables from ``data_dir`` and returns a DataFrame.
Jobs that also persist tables or models accept a ``warehouse``, which defaults to a new scratch warehouse.
"""
