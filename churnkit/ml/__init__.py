"""Churn models on the user table: splitting, feature vectors, scaling,
classifiers, cross-validation, evaluation and explanation (Spark MLlib)."""
