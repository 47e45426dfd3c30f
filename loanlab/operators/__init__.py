"""Reusable DataFrame operators over named columns."""
