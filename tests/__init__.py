"""Tests for the basketry library."""
