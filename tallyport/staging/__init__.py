"""Staging layer: build the five staging files from parsed records and cast their string fields."""
