"""I/O for table folders, CSV files, databases, shapefiles and scratch space."""
