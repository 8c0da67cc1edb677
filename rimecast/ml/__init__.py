"""Classifier training, validation, explainability and persistence."""
