"""Column expressions shared by the jobs: money, ratios, local dates, text."""

from tillroll.functions.columns import *
