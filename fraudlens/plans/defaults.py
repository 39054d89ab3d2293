"""Run parameters the folder-level jobs use."""

from __future__ import annotations

import datetime as dt

# Run time of the detection run the jobs perform (a Monday, 02:00, the hour
# of the daily run); every alert of one run shares it.
RUN_TS = dt.datetime(2026, 1, 5, 2, 0, 0)

# Seed of every random draw, so that jobs are repeatable.
SEED = 42

# Number of top names in the most-flagged-customers report.
TOP_K = 5
