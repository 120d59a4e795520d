"""Batch jobs that read from and write to storage. Rerunning a job does not duplicate rows."""
