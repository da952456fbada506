"""Subscription star schema: extract cleaning, dimensional modelling, loading and export."""
