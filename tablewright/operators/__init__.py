"""Reusable DataFrame operators: runs, running aggregates, transitions, rankings, sessions,
interval segments and dimension joins."""
