"""Readers and writers: capture directories, tables, split files, result files and the shared workspace."""
