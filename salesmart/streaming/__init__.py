"""Streaming loads of the raw export: facts, running revenue, dedupe, lateness and quota alerts."""
