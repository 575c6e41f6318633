"""Spark jobs for preparing labelled images, training classifiers and evaluating predictions."""

__version__ = "0.1.0"
