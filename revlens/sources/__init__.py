"""Readers and writers: project tables, stage CSVs and landed store payloads."""
