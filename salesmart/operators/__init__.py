"""DataFrame-to-DataFrame jobs: dimensions, facts, reports, checks, hierarchy, estimates, forecast."""
