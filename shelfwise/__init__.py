"""shelfwise: Spark DataFrame analytics for game sales and book ratings.

The package is organised by the layer a piece of code lives in:

* ``sources``   -- reading tables and raw CSV deliveries into typed DataFrames.
* ``functions`` -- column expressions shared by many operators (exact decimal
  rounding, seeded hashing, region leaders, age bands).
* ``operators`` -- DataFrame -> DataFrame building blocks (sales totals,
  rating imputation, co-rating similarity, recommendation ranking, regression).
* ``plans``     -- end-to-end queries and batch jobs that read named tables
  from a folder and compose the operators.
* ``streaming`` -- Structured Streaming jobs over the rating-change feed and
  the incoming-file folder.

Every operator returns a lazy DataFrame; nothing collects data to the driver
except model fitting, which Spark ML does by design.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
