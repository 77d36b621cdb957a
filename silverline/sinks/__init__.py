"""Writers for lake zones, CSV exports and database tables."""
