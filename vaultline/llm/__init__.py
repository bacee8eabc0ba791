"""Operators for preparing text corpora: cleaning, deduplicating, mixing, formatting and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to whole tables.
"""
