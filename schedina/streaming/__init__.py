"""Structured Streaming jobs over the ticket, leg and outcome-feed tables."""
