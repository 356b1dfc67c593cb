"""Streaming forms of the jobs: watermarked windows, keyed state and restartable sinks."""
