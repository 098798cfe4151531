"""Licence detection by matching digests of normalised text."""
