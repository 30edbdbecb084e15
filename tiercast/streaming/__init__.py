"""Structured Streaming jobs. All resume from checkpoints, and none sets a watermark, so late data is never dropped."""
