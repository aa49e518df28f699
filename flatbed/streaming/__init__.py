"""Structured Streaming jobs.

Every job resumes from its checkpoint without losing or duplicating input, and none drops
late events.
"""
