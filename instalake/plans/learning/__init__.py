"""Models trained on offers and applications.

Training rows with identical features are pre-aggregated into weighted rows, so iterative fitting runs on a table
that barely grows with the input size.
"""
