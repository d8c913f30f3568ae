"""Score evaluation and model fitting against observed credit events, and unsupervised analysis of the panel."""
