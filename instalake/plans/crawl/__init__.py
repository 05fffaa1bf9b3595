"""Extracting the products CSV from a stored crawl of the shop."""
