"""Readers and writers: stored tables, envelope files and message topics."""
