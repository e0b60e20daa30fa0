"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the four input tables defined in ``demandlake.sources.tables``. Queries that
write data use a new scratch folder under ``spark.checkpoint.dir``, which exists for the lifetime
of the application. To retain outputs, call the job in ``demandlake.plans`` with your own folder.
"""
