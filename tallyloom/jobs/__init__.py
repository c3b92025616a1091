"""End-to-end jobs. Each reads a ``source`` path, writes named tables to an ``output`` folder, and returns its result.

A rerun overwrites the job's own tables and leaves the rest of the folder unchanged.
"""
