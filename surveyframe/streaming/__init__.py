"""Incremental jobs over survey interviews as they arrive."""
