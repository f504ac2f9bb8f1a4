"""Dashboard reports beyond the five Gold tables. Revenue stays decimal until the final cast."""
