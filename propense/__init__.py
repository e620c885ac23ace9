"""Data cleaning, validation, model training, scoring and monitoring for binary classification on Apache Spark."""

__version__ = "0.1.0"
