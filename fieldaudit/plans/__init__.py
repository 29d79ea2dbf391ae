"""Reports composed from the operators: audits, evaluation metrics, scorecards, reconciliations,
notification outboxes, masking and comparisons. Each returns lazy DataFrames."""
