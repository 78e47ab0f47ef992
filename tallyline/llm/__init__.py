"""Preparing text corpora for language-model training: filtering, mixing, scanning, de-duplication, scoring, packing.

Nothing else in the package imports this subpackage.
"""
