"""Relational operators of the ownership and commission jobs, as DataFrame functions."""
