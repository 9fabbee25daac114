"""Tests for the listweave library."""
