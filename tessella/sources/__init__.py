"""Readers: layers from tables, delimited text, WKB, GeoJSON, shapefiles, swaths, custom mappers."""
