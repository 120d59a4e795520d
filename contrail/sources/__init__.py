"""Readers and writers for input tables, snapshot zones, the lake, reports and scratch space.

Every location is a Hadoop-compatible file system URI (hdfs://, s3a://, abfss://, gs://)
or a plain path.
"""
