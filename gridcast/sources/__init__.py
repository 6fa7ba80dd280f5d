"""Landed inputs, their decoding, and stored tables."""
