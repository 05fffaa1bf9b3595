"""Fraud signals for applications. Placeholder phone and identity numbers are treated like any other value."""
