"""Fleet planning on the zone-to-zone route network derived from trips."""
