"""launchlens: launch-outcome analytics on Spark.

Cleans a raw feed of game launches, scores each launch from its first-day
outcomes, contrasts the top-scoring decile with the rest, and fits a
boosted-tree model that predicts the score from pre-launch signals.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole study.
"""

__version__ = "0.1.0"
