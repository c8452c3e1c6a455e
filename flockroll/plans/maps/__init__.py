"""Geocoding and the household map."""
