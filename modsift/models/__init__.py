"""Training, inference and persistence for binary text classifiers."""
