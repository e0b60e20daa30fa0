"""Hourly electricity-demand analytics and day-ahead forecasting on Apache Spark.

Most of the library operates on a *series*: a table with one row per ``area_id`` and hourly ``ts``
(a timestamp without time zone), a non-null ``demand_mw`` and an optional ``market_demand_mw``.
"""

__version__ = "0.1.0"
