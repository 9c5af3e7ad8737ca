"""Streaming jobs that incrementally update tables as export files arrive.

Each job processes the files that arrived since its last run with the same `output_dir`, updates its
table and returns it. With `every` set, it runs continuously instead. A stopped job resumes from its
checkpoint without losing or duplicating rows. No watermarks are used, because late-arriving rows
must always be included.
"""
