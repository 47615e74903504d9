"""End-to-end transforms: raw access log or loan extracts in, result DataFrames out."""
