"""Prediction, clustering and scoring models trained on the reports."""
