"""Structured Streaming jobs. Each job checkpoints its progress and resumes from it on restart."""
