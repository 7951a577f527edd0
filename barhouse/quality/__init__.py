"""Checks on the lake and the warehouse: what is broken, missing, repeated or out of place."""
