"""Readers of raw text inputs and writers of text and partitioned outputs."""
