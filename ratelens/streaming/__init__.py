"""Structured Streaming jobs that keep the study's results current as data arrives."""
