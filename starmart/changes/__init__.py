"""Incremental subscription updates from a change feed, avoiding a full reload of the extract."""
