"""Structured Streaming jobs that update tables incrementally.

Each job can stop at any point and resume from its checkpoint without losing or duplicating rows. None uses a watermark:
lateness is determined from each row's `received_at`, so results do not depend on micro-batch boundaries.
"""
