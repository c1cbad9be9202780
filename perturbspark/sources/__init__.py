"""Readers and writers for study inputs and outputs.

Output from earlier runs is never overwritten or deleted. Unversioned outputs require a new path; tables that
change over time are written as a new version alongside the previous one.
"""
