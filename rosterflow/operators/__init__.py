"""Distributed table operators: ordinals, positional pairing, counts,
histograms, duplicate detection, profiles, estimates and models."""
