"""Structured Streaming jobs over arriving files: incremental cleaning, running aggregates
and a latest-record table. Every job keeps its progress in a checkpoint folder, so a stop
and restart neither loses nor repeats input."""
