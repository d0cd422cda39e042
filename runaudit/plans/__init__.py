"""Whole jobs and one callable per query over a folder of input tables."""
