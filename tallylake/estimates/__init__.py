"""Sketches and samples with known error bounds that shuffle far less data than exact queries."""
