"""Readers and writers: the raw order-line export, CSV stage files and model tables."""
