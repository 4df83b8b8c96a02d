"""Structured Streaming jobs. Each stores its checkpoint alongside its table and resumes from it on restart."""
