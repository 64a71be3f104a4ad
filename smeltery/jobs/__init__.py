"""Jobs that each populate one lake table. Every job is safe to rerun after a failure."""
