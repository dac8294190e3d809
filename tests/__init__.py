"""Tests for the tocsin package."""
