"""Readers and writers: log text, topics, the archive, stored reports and view counts."""
