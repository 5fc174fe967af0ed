"""Structured Streaming versions of the checks: landing files in, current result tables out."""
