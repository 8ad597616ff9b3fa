"""Transforms that parse raw text into typed, enriched rows, shared by batch and streaming jobs."""
