"""Structured Streaming jobs for the at-least-once event feed."""
