"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, since responses may arrive days late and must still be processed. Each
micro-batch ends in a single warehouse commit and is idempotent, so it can safely be replayed.
"""
