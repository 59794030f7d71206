"""Readers and writers: numbered lines, delimited and CSV scans, raw files, manifests."""
