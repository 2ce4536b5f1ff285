"""Models that train on rows before a cutoff time and score the rows after it."""
