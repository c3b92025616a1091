"""NumPy kernels that run inside Spark tasks, for the few operations that built-in functions handle poorly.

These cover nearest-centroid search, character-level processing of long texts, image files and tiles, cumulative
maxima over long height profiles, and JSON that exceeds the limits of Spark's parser.
"""
