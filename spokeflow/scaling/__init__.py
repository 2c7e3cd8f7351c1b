"""Joins, windows and iterative algorithms that stay distributed under data skew."""
