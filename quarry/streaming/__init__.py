"""Structured Streaming jobs over landing folders of access-log and loan files."""
