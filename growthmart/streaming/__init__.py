"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark: measurements can arrive years late and must still count in the month they were taken.
"""
