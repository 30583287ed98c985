"""Structured Streaming jobs that update tables incrementally as files arrive.

Transactions can arrive days late and must still be processed, so no job sets a watermark. Every job resumes from its
checkpoint after a restart without losing or duplicating rows.
"""
