"""Spatial analysis of polling places: coordinate validation, nearest neighbors, map tiles and contiguous areas."""
