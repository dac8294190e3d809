"""Marker layers, density grids and point samples for map visualization."""
