"""Test suite for marketloom."""
