"""Streaming and incremental maintenance of daily demand, de-duplicated lines and plans."""
