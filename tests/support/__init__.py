"""Shared test utilities: archive builders, a reference model of the loader, and assertions."""
