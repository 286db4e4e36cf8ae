"""Readers for trip feeds and the zone lookup, and the report sinks."""
