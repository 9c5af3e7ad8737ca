"""Tests for the tallyhouse package."""
