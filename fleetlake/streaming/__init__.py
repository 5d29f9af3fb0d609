"""Streaming jobs.

Inputs contain duplicates and rows that arrive hours late, and every row must be counted exactly once. A watermark
would drop late rows, and a state store without one would grow unbounded. State is therefore kept in tables, mostly
partitioned by time, and each micro-batch reads and rewrites only the time span it can affect. The streams in
`live_alerts` are the exception: their output cannot be retracted, so they use keyed state and timers.

Each job processes the new files once, or runs continuously if its `StreamOptions` has a trigger interval. When
restarted with the same `out_dir`, it resumes where it stopped.
"""
