"""Labelled datasets and text classifiers for question moderation, built on Spark."""

__version__ = "0.1.0"
