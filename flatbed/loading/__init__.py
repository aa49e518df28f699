"""Loads landed files into the warehouse, records audit events and queues failures."""
