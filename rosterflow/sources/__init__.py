"""Readers and writers: landing tables, CSV, stored tables and generators."""
