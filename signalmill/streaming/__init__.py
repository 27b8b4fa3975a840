"""Structured Streaming jobs. ``start_*`` functions start a job and ``read_*`` functions read its output."""
