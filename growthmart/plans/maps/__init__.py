"""Village boundaries, boundary-to-location matching, and prevalence maps."""
