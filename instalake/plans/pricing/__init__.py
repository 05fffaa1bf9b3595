"""Offer price reports. Only positive amounts are valid prices, and text is compared without normalization."""
