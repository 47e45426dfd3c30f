"""The loan analysis: datasets, reports, stage jobs and model comparisons."""
