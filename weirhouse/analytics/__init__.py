"""Exact (non-approximate) reports on water quality, weather and consumption."""
