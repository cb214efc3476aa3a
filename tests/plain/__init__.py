"""Slow, obvious single-machine versions of the jobs, for the tests to compare with."""
