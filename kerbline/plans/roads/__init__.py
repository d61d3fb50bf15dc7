"""Geospatial jobs: accident-to-road matching, the road network, hotspots and road entity resolution."""
