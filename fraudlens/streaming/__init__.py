"""Structured Streaming versions of detection and of two reports."""
