"""Whole jobs composed from the operators: replays, settlement, table services."""
