"""Composable DataFrame transformations used by loads, checks and reports."""
