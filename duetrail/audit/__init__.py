"""Audit checks on the report: omissions, double counting and candidate matches."""
