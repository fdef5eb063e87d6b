"""Relational operators over feed lines and decoded fares."""
