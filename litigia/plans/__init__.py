"""Pipelines and runnable jobs built from the operators."""
