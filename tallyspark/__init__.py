"""tallyspark: sales analytics on Spark.

Cleans weekly order exports into a clean sales table and answers business
questions over it: KPI reports, dashboard aggregates, profiles and
distributions, hypothesis tests, trends and forecasts, customer segments and
regression models, each as a DataFrame job that runs on a cluster.
"""

__version__ = "0.1.0"
