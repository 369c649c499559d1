"""Readers for the landing tables and the raw file bodies they carry."""
