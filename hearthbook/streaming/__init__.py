"""Streaming jobs that update tables incrementally as input files arrive.

Each job processes all input received since its last run, returns the updated table, and resumes from its
checkpoint when restarted with the same `output_dir`. There are no watermarks: an export restates months of
history and may arrive years late, so late data is never discarded.
"""
