"""Structured Streaming jobs: the incremental forms of the batch jobs.

Each job reads its table as a file stream with a fixed schema, keeps a
checkpoint so a restarted query resumes where it stopped, and writes every
micro-batch to a folder named by its batch id with overwrite, so a replayed
batch replaces its own output instead of adding to it.
"""
