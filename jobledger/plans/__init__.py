"""Models and reports defined as DataFrame transformations. They do not write tables."""
