"""The feeds as resumable Structured Streaming jobs."""
