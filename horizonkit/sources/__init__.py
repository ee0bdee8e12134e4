"""Readers, writers, delivered-line parsers and synthetic data generators."""
