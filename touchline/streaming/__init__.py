"""Structured Streaming jobs that incrementally update tables.

Results can arrive years late and duplicate messages weeks apart, so these jobs use no watermarks and never drop late
data. Each job stores its checkpoint alongside its tables and resumes when restarted with the same output directory.
"""
