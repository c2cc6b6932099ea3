"""Structured Streaming jobs: replayed file streams and the camera frame pipeline."""
