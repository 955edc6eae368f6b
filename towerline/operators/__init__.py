"""Reusable, feed-agnostic DataFrame operators."""
