"""Query plans: pure DataFrame-to-DataFrame builders for every published table and report."""
