"""quarry: Spark jobs for song, ballpark and movie reports, feature-table
cleaning, and distributed fitting and scoring of small learning models.

Every public job is a function from a SparkSession (or DataFrames) to a lazy
DataFrame; nothing is collected unless a job needs a small, bounded summary
(model parameters, bucket counts) on the driver.
"""

__all__ = ["session"]
