"""Structured Streaming jobs. Each one resumes from its checkpoint on restart."""
