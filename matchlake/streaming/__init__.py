"""Structured Streaming jobs that keep the goal fact and the team standings current
while raw match rows arrive."""
