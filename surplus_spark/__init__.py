"""Household-finance analytics on Spark.

Given tables of households, their debts and investments, market readings and
advice requests, the jobs in this package work out how a household's monthly
surplus should be split between paying down debt and investing: a rule-based
allocation, debt payment waterfalls, yearly net-worth projections, best-split
labelling, policy scoring, feature engineering, model training and evaluation,
and data-quality reports.  Every job is a DataFrame plan; only small statistics
(quantile cut points, model weights, bucket counts) ever reach the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
