"""Structured Streaming jobs over landed files.

Sources are folders that receive files over time (landed API pages, raw
documents).  Each job keeps a checkpoint so that a stopped stream restarts
where it left off, and writes its sink in a way a replayed micro-batch cannot
double.
"""
