"""Structured Streaming jobs that update tables incrementally as files arrive.

No job sets a watermark: re-sent rows can arrive years late and must still be counted exactly once.
"""
