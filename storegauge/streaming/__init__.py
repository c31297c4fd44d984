"""Resumable streaming jobs that read Parquet files from a landing zone.

Each call processes the files that arrived since the previous call and then returns. No job uses a
watermark, because restatements must be applied however old their month is. With ``reset``, a job
discards its checkpoint and reprocesses all landed files.
"""
