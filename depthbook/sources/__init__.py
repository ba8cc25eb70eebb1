"""Readers for captured frames, recorder logs, metric samples and the book lake."""
