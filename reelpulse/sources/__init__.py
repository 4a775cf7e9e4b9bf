"""Readers and writers: event history files, broker messages, serving store."""
