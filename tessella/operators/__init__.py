"""Spatial operators: cell joins, kNN, statistics, layouts, rasters and image encoding."""
