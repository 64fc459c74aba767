"""Preparing text corpora: deduplication, decontamination, quality, licences, archives and tokens."""
