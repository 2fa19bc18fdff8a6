"""Streaming jobs. Each micro-batch is idempotent, so a stream can be stopped and resumed at any point."""
