"""clickstar: a Spark-native web-session conversion warehouse.

The package loads landed session exports, models them as a star schema
(five dimensions around one session fact), computes conversion and behaviour
marts, checks the warehouse's integrity, and trains, scores and evaluates
purchase-intent classifiers. Everything is expressed with the DataFrame API,
Spark SQL, Structured Streaming and ``pyspark.ml`` so the same code runs on a
laptop and on a cluster.

Layout:

- ``sources``: readers for the landed tables and writers for the warehouse.
- ``functions``: column expressions (header rule, flag coercion, month lookup).
- ``operators``: reusable DataFrame operators (gap-free positions, running
  totals, surrogate-key dimensions, conversion aggregates, quantiles).
- ``plans``: the jobs themselves (ingest, warehouse, quality, insights,
  features, models, evaluation).
- ``streaming``: Structured Streaming versions of ingest, monitoring and
  scoring.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
