"""Regression models and feature importance metrics."""
