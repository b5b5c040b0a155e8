"""Incremental processing of the complaint feed, one delivery batch at a time."""
