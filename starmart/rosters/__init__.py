"""Roster files submitted by the sites, stored in a binary table column."""
