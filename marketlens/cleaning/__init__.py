"""Clean sparse raw records into processed prices enriched with weather and exchange rates."""
