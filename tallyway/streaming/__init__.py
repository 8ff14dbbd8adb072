"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

No job uses a watermark, because fetches can arrive months late and must still be included. Results do not
depend on arrival order, micro-batch boundaries or restarts. Each job needs its own output directory,
where it also stores its checkpoint.
"""
