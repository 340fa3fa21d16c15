"""Readers of the landed feed: raw lines, manifests, staged files, archives."""
