"""Readers: delimited fix files, raw point text and shapefile folders."""
