"""Building, publishing and maintaining the catalog of average prices."""
