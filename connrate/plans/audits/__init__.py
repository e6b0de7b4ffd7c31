"""Data quality audits for errors in the flight reports that would silently distort connections."""
