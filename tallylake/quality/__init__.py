"""Check deliveries, orders and the catalogue for rejected, dropped, duplicate or unpriced data."""
