"""DataFrame operators: timeline, features, scores, retention, churn, checks and reports."""
