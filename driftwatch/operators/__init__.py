"""Lazy DataFrame -> DataFrame operators over the compliance tables."""
