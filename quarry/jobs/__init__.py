"""Runnable jobs: a session and an input folder in, a result DataFrame out (tables written on the way)."""
