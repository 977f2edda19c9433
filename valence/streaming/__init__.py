"""Streaming pieces: scored rows shared with batch jobs, bounded runs, graceful
stops and the replay-safe per-batch count history."""
