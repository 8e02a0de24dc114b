"""Batch transformations from marketplace tables to feature tables and reports."""
