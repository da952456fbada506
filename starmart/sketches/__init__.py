"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""
