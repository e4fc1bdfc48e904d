"""Structured Streaming jobs: running per-run counts and quality over landed
extract rows, and the continuous sync that applies complete runs in order."""
