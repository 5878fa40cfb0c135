"""Models that learn categories or topics from transaction descriptions."""
