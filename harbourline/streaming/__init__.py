"""Structured Streaming forms of the recurring jobs; each equals its batch form on the same input."""
