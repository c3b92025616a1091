"""Storage for data between pipeline steps: files, the shared scratch folder and mutable tables."""
