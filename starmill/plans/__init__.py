"""Table and report definitions as lazy DataFrame transformations. Nothing in this package writes data."""
