"""Composite jobs built from the operators: geocoding, forecast refresh, request
answering and replica sync."""
