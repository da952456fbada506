"""Aggregate tables for the subscription dashboard, built from parsed, cleaned or flattened rows."""
