"""Shared Hypothesis settings for this package's property-based tests."""

from hypothesis import settings

# Disable deadlines because Arrow's lazy imports slow down whichever example runs first.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
