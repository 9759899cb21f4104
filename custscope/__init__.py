"""Customer-lifecycle analytics on Spark.

Five activity sources (purchases, product events, web sessions, social
engagement and support contacts) are folded into one timeline per customer.
From it the package computes cohort retention grids, RFM scores with a
heuristic lifetime value, rule-based churn-risk tiers, table checks and
incremental, restartable refreshes.  Every operator is a plain function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
