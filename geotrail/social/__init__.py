"""Social graph analytics for contacts and channels: graph structure, co-location and recommendations."""
