"""Classifier definitions, distributed training and model persistence."""
