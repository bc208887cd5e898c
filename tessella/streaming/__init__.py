"""Streaming jobs over the trip feed and the keyed trip merge."""
