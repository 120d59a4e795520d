"""Structured Streaming jobs that read Parquet files from landing directories.

Reports can arrive days late and must not be dropped, so there are no watermarks and a state store
would grow without bound. All state is kept in the output table instead, and each micro-batch reads
only the part it affects.

Every `start_*` function returns the running query. By default, it processes the available data and
stops; set `every` to a trigger interval to keep polling. Restarting with the same checkpoint
resumes the query, and replaying a batch is idempotent.
"""
