"""Helpers that build small tables and compare results."""

# Maps each test scenario to its Spark session fixture and input directory fixture.
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("cluster", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
