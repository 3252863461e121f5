"""Incremental versions of the cleaning, payload-ingest and sentiment-summary jobs.

Sources are folders of Parquet files read with Structured Streaming; files are
taken oldest first. Every query keeps its progress in a checkpoint folder, so a
restarted query resumes after the last committed batch.
"""
