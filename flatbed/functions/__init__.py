"""Column expressions for array serialization, timestamps, link ids, types and line parsing."""
