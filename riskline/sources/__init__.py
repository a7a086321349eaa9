"""Readers and writers: raw tables, layers, capture logs, baselines, matrices, reports."""
