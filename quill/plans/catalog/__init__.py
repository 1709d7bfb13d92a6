"""Catalogue jobs."""
