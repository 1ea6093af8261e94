"""Statistical and machine learning models for yellow taxi rides.

Each model is fitted on its full training set, which is first aggregated into moments, counts or
sketches. Training therefore takes a small, fixed number of passes over the data.
"""
