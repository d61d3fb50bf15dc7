"""Jobs that profile the contents and data quality of the raw accidents, the road list and the map."""
