"""Readers for the complaint feed, legacy CSV exports and dashboard selections."""
