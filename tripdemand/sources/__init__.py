"""Readers for trip files, the zone map and the trip feed; writers for results."""
