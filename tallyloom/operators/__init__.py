"""DataFrame-to-DataFrame operators, independent of storage paths and jobs."""
