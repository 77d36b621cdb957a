"""Structured Streaming jobs: raw files become silver rows, or keep running totals, as they arrive.

All jobs read a folder as a file stream, keep a checkpoint so a restart resumes without loss or duplicates,
and can run as ``availableNow`` catch-up batches or continuously.
"""
