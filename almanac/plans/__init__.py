"""Whole jobs: read tables, run operators, write results.

``jobs`` holds one function per named job, each taking a session and the
folder holding the tables.  ``stages`` holds the replaceable preparation
and query stages and example custom stages.
"""
