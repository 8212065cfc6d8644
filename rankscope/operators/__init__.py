"""DataFrame-to-DataFrame steps of the ranking job and its audits; batch and stream alike."""
