"""Classifier training, comparison, tuning and publishing."""
