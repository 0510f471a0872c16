"""Readers and writers: tables, raw record lines, text reports and shards."""
