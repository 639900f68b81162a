"""Writers of finished tables."""
