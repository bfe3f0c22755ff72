"""Models trained on the data lake. Each has a training step that saves the model and an inference step that loads it.

A ``history`` argument holds the raw events up to and including the training cutoff date.
"""
