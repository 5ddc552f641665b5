"""Structured Streaming jobs over landing-file announcements and raw rows.

Sources are file streams: announcement files (rows of ``landing_file``) dropped into a
folder as files arrive, or chunks of raw rows in load order. Progress and operator state
live in the checkpoint location, so a restarted query resumes where it stopped; every sink
is exactly-once (Spark's file sink with its commit log) or idempotent per micro-batch.
"""
